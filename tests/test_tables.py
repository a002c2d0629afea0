"""Test versioned tables, logs, fingerprints, and the jobs that only write tables."""

import math
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from churnmill.operators.feed import with_merge_actions
from churnmill.operators.versions import (
    UnknownVersionError,
    filter_to_version,
    fingerprint_versions,
    latest_version,
)
from churnmill.plans import preparation
from churnmill.plans.exploration import profile_raw_table
from churnmill.queries import ingestion, ingestion_sql, profiling_sql, scoring, versions
from churnmill.queries.common import named_view
from churnmill.schema import CUSTOMER_COLUMNS
from churnmill.session import get_shared_dir
from churnmill.sources.datasets import read_table, table_path
from churnmill.sources.folders import Folder
from churnmill.sources.logs import Log
from churnmill.sources.tables import SchemaMismatchError
from churnmill.sources.workspace import Workspace
from tests.comparing import assert_matches_sql, sorted_rows
from tests.plans import get_physical_plan, get_output_row_counts
from tests.stopping import run_with_crashes


def test_temp_workspace_is_under_session_checkpoint_dir(spark, workspace):
    assert workspace.root.startswith(get_shared_dir(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_dir(spark)


def test_overwrite_creates_new_version_under_same_name(spark, workspace, frame):
    table = workspace.table("things")
    assert (
        table.overwrite(frame("x int", (1,)), "first", description="It's a table.") == 0
    )
    assert (
        table.overwrite(
            spark.table(table.name).select((col("x") + 1).alias("x")), "second"
        )
        == 1
    )
    assert sorted_rows(spark.table(table.name)) == [(2,)]
    assert sorted_rows(table.read(0)) == [(1,)]
    assert spark.catalog.getTable(table.name).description == "It's a table."
    with pytest.raises(UnknownVersionError):
        table.read(2)


def test_schema_change_requires_replace_schema(spark, workspace, frame):
    table = workspace.table("things")
    table.overwrite(frame("x int", (1,)), "first", description="Kept.")
    evolved_df = frame("x int, y string", (2, "b"))
    with pytest.raises(SchemaMismatchError):
        table.overwrite(evolved_df, "second")
    table.overwrite(evolved_df, "second", replace_schema=True)
    assert sorted_rows(spark.table(table.name)) == [(2, "b")]
    assert sorted_rows(table.history(), "table_version", "x", "y") == [
        (0, 1, None),
        (1, 2, "b"),
    ]
    assert spark.catalog.getTable(table.name).description == "Kept."


def test_history_of_500_versions_uses_single_scan_with_partition_pruning(
    spark, workspace, frame, configured
):
    table = workspace.table("things")
    table.overwrite(frame("x int", (1,), (2,)).coalesce(1), "first")
    table_dir = Path(workspace.root.removeprefix("file:"), "tables", "things")
    for version in range(1, 499):
        shutil.copytree(
            table_dir / "table_version=0", table_dir / f"table_version={version}"
        )
    table.overwrite(frame("y string, x int", ("b", 3)), "wider", replace_schema=True)
    history_df = table.history()
    assert get_physical_plan(history_df).count("FileScan") == 1 and (
        history_df.count(),
        latest_version(history_df),
    ) == (999, 499)
    assert sorted_rows(history_df.filter("table_version > 497"), "x", "y") == [
        (1, None),
        (2, None),
        (3, "b"),
    ]
    with configured({"spark.sql.adaptive.enabled": "false"}):
        assert get_output_row_counts(filter_to_version(history_df, 7), "Scan") == [2]


def test_versions_with_conflicting_column_types_are_scanned_separately(
    workspace, frame
):
    table = workspace.table("things")
    for version, schema in enumerate(["x int", "x double", "x int", "x double"]):
        table.overwrite(frame(schema, (version,)), str(version), replace_schema=True)
    assert sorted_rows(table.history(), "table_version", "x") == [
        (n, n) for n in range(4)
    ]
    assert get_physical_plan(table.history()).count("FileScan") == 2


def test_failed_write_is_not_visible_to_readers(spark, workspace):
    table = workspace.table("things")
    table.overwrite(spark.range(3), "first")
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('no')) AS id"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.overwrite(failing_df, "second")
    assert table.versions() == [0] and spark.table(table.name).count() == 3


def test_overwrite_is_idempotent_when_reopened_in_another_database(
    spark, workspace, frame
):
    workspace.table("things").overwrite(frame("x int", (1,)), "first")
    reopened = Workspace(spark, workspace.root, f"{workspace.database}_again").table(
        "things"
    )
    assert reopened.overwrite(frame("x int", (2,)), "first") == 0
    assert sorted_rows(spark.table(reopened.name)) == [(1,)]


@pytest.mark.parametrize("columns", ["x int", "y string"])
def test_overwrite_rejects_name_collision_with_unrelated_table(
    spark, workspace, frame, columns
):
    table = workspace.table("things")
    frame("x int", (1,)).write.option(
        "path", f"{workspace.root}/elsewhere"
    ).saveAsTable(table.name)
    with pytest.raises(ValueError, match="taken"):
        table.overwrite(frame(columns), "first")
    assert sorted_rows(spark.table(table.name)) == [(1,)]


def test_table_name_rejects_sql_injection_and_path_traversal(workspace):
    with pytest.raises(ValueError):
        workspace.table("../x; DROP TABLE y")


def test_log_append_is_idempotent_per_request(workspace, frame):
    log = workspace.log("events", "x int, note string")
    assert log.read().isEmpty()
    for request_id, x in (("a", 1), ("b", 2), ("a", 3)):
        stored_df = log.append(frame("x int", (x,)), request_id)
    assert sorted_rows(stored_df) == [(1, None)]
    assert sorted_rows(log.read()) == [(1, None), (2, None)]


def test_keyed_log_upserts_and_compacts_batches(spark, workspace, frame):
    log = Log(
        spark,
        workspace.path("logs", "state"),
        "key string, x int",
        ["key"],
        fold_after=2,
    )
    for batch_id, key in enumerate(["a", "b", "a", None, "b", None]):
        log.append(frame("key string, x int", (key, batch_id)), str(batch_id))
    assert sorted_rows(log.read()) == [("a", 2), ("b", 4), (None, 5)]
    assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) <= 2


def test_sorted_log_uses_tiered_compaction_and_recovers_from_crashes(
    spark, workspace, frame
):
    log = Log(
        spark, workspace.path("logs", "events"), "x int", fold_after=2, sorted_by=["x"]
    )
    for batch_id in range(7):
        run_with_crashes(
            lambda: log.append(frame("x int", (batch_id % 5,)), str(batch_id))
        )
    assert sorted_rows(log.read()) == [(0,), (0,), (1,), (1,), (2,), (3,), (4,)]
    assert sorted_rows(log.batch("3")) == [(3,)]
    assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) == 3


def test_log_listing_is_cached_across_read_append_and_compaction(
    spark, workspace, frame, monkeypatch
):
    log = Log(
        spark, workspace.path("logs", "events"), "x int", fold_after=2, sorted_by=["x"]
    )
    patterns, original_glob = [], Folder.glob
    log.append(frame("x int", (1,)), "first")
    monkeypatch.setattr(
        Folder,
        "glob",
        lambda folder, pattern: patterns.append(pattern)
        or original_glob(folder, pattern),
    )
    with log.listed_once():
        log.append(log.read().selectExpr("x + 1 AS x"), "second")
        assert (
            log.has("second")
            and not log.has("third")
            and sorted_rows(log.read()) == [(1,), (2,)]
        )
    assert sum("=*" in pattern for pattern in patterns) == 1
    assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) == 1


def test_fingerprint_depends_on_content_but_not_row_order(frame):
    base = [("a", "b", 1.0), ("c", None, 2.0)]
    variants = [
        base,
        base[::-1],
        base[:1],
        base + base[:1],
        base + base[:1] * 2,
        [("b", "a", 1.0), base[1]],
        [base[0], (None, "c", 2.0)],
        [base[0], ("c", "", 2.0)],
        [base[0], ("c", None, math.nan)],
        [("ab", "", 1.0), base[1]],
    ]
    rows = [
        (100 * v + n, v, "train", *row)
        for v, variant in enumerate(variants)
        for n, row in enumerate(variant)
    ]
    history_df = frame(
        "row_id int, table_version int, split string, x string, y string, z double",
        *rows,
    )
    digests = [
        digest
        for _, digest in sorted_rows(
            fingerprint_versions(history_df), "table_version", "digest"
        )
    ]
    assert digests[0] == digests[1] and len(set(digests)) == len(variants) - 1


def test_version_scan_requires_existing_version(spark, awkward_dir):
    assert sorted_rows(
        versions.table_version_scan(spark, awkward_dir, 2)
        .select("table_version")
        .distinct()
    ) == [(2,)]
    with pytest.raises(UnknownVersionError):
        versions.table_version_scan(spark, awkward_dir, 3)


def test_preparation_recovers_from_crashes(spark, workspace, awkward_dir):
    extracts_path = table_path(awkward_dir, "extract_lines")
    assert (
        run_with_crashes(
            lambda: preparation.prepare_training_table(
                workspace, extracts_path, "day 1"
            )
        )
        == 1
    )
    raw_table = workspace.table("subscribers")
    training_table = workspace.table("training")
    assert raw_table.versions() == training_table.versions() == [0]
    assert (
        spark.catalog.getTable(training_table.name).description
        == preparation.TRAINING_DESCRIPTION
    )
    assert sum(
        preparation.split_shares(training_table.read()).values()
    ) == pytest.approx(1)


def test_feed_merge_handles_out_of_order_and_overlapping_batches(
    spark, workspace, awkward_dir
):
    feed_df = read_table(spark, awkward_dir, "subscriber_feed")
    raw_table = workspace.table("subscribers")
    raw_table.overwrite(read_table(spark, awkward_dir, "subscribers"), "land")
    for request_id, predicate in (
        ("late", "event_id >= 70"),
        ("early", "event_id < 70"),
        ("again", "event_id < 100"),
    ):
        run_with_crashes(
            lambda: preparation.merge_feed(
                workspace, feed_df.filter(predicate), request_id
            )
        )
    actions_df = with_merge_actions(
        raw_table.read(), preparation.get_latest_events_table(workspace).read()
    )
    merged_df = actions_df.select(*CUSTOMER_COLUMNS, "merge_action", "event_id")
    assert_matches_sql(merged_df, ingestion_sql.MERGE_SUBSCRIBER_FEED, awkward_dir)
    assert (
        preparation.publish_training_table(workspace, raw_table.read(), "next")
        .read()
        .count()
        == merged_df.count()
    )

    null_key_count = sum(
        df.filter("customer_id is null").distinct().count()
        for df in (feed_df, raw_table.read(0))
    )
    assert preparation.unidentified_records(workspace).read().count() == null_key_count


def test_rerunning_preparation_preserves_feed_updates(spark, workspace, awkward_dir):
    extracts_path = table_path(awkward_dir, "extract_lines")
    feed_df = read_table(spark, awkward_dir, "subscriber_feed")
    preparation.land_extracts(workspace, extracts_path, "land")
    for day, predicate in enumerate(("event_id < 70", "event_id >= 70")):
        preparation.merge_feed(workspace, feed_df.filter(predicate), f"merge {day}")
        training_df = preparation.prepare_training_table(
            workspace, extracts_path, f"prepare {day}"
        ).read()
    events = sorted_rows(
        feed_df.filter("customer_id IS NOT NULL"),
        "event_time",
        "event_id",
        "customer_id",
        "payment_method",
    )
    published = sorted_rows(training_df, "customer_id", "payment_method")
    assert len(dict(published)) == len(published) and dict(
        event[2:] for event in events
    ).items() <= set(published)


def test_refresh_upserts_preserves_splits_and_recovers_from_crashes(
    spark, workspace, awkward_dir
):
    subscribers_df, feed_df = (
        read_table(spark, awkward_dir, name)
        for name in ("subscribers", "subscriber_feed")
    )
    workspace.table("subscribers").overwrite(subscribers_df, "land")
    initial_df = preparation.publish_training_table(
        workspace, subscribers_df, "first", description="Owned by finance"
    ).read()
    extracts_path = table_path(awkward_dir, "extract_lines")
    assert (
        run_with_crashes(
            lambda: preparation.refresh_training_table(
                workspace, "next", extracts_path, feed_df.filter("event_id < 30")
            )
        )
        == 3
    )
    table = workspace.table("training")
    assert table.versions() == [0, 1] and table.description() == "Owned by finance"
    initial_splits = dict(sorted_rows(initial_df, "customer_id", "split"))
    for row in table.read().collect():
        assert row.previous_split == initial_splits.get(
            row.customer_id
        ) and row.previous_split in (None, row.split)
    assert (
        workspace.table("subscribers").read().count()
        == table.read().select("customer_id").dropna().distinct().count()
    )


def test_refresh_keeps_latest_record_from_highest_priority_source(spark, awkward_dir):
    refreshed_df = ingestion.refresh_training_table(spark, awkward_dir)
    assert_matches_sql(
        refreshed_df.select("customer_id", "payment_method", "source"),
        ingestion_sql.REFRESHED_SOURCES,
        awkward_dir,
    )


def test_publishing_preserves_description_set_in_catalog(spark, workspace, awkward_dir):
    extracts_path = table_path(awkward_dir, "extract_lines")
    table = preparation.prepare_training_table(workspace, extracts_path, "monday")
    spark.sql(f"COMMENT ON TABLE {table.name} IS 'Owned by finance'")
    preparation.prepare_training_table(workspace, extracts_path, "monday")
    preparation.publish_training_table(
        workspace, read_table(spark, awkward_dir, "subscribers"), "tuesday"
    )
    preparation.prepare_training_table(workspace, extracts_path, "wednesday")
    assert spark.catalog.getTable(table.name).description == "Owned by finance"


def test_adding_column_preserves_catalog_entry(spark, workspace, frame):
    table = workspace.table("things")
    table.overwrite(frame("x int", (1,)), "first")
    spark.sql(f"ALTER TABLE {table.name} SET TBLPROPERTIES (mark = 'kept')")
    table.overwrite(frame("x int, y string", (2, "b")), "second", replace_schema=True)
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {table.name} ('mark')").first().value == "kept"
    )


def test_queries_do_not_leak_catalog_entries(spark, awkward_dir):
    def list_catalog_names():
        return [
            entry.name
            for entry in (*spark.catalog.listDatabases(), *spark.catalog.listTables())
        ]

    names_before = list_catalog_names()
    results = [
        query(spark, awkward_dir)
        for query in (ingestion.csv_ingest, scoring.score_with_champion)
    ]
    assert list_catalog_names() == names_before and all(
        result.count() for result in results
    )


def test_profile_raw_table_writes_plot_tables(spark, workspace, awkward_dir):
    with named_view(spark, awkward_dir, "subscribers") as source:
        profile_raw_table(workspace, source, "first")
    assert_matches_sql(
        workspace.table("profile_boxes").read(), profiling_sql.BOX_STATS, awkward_dir
    )
    assert_matches_sql(
        workspace.table("profile_density").read(),
        profiling_sql.DENSITY_BY_CLASS,
        awkward_dir,
    )
    columns = ["row_id", "measure", "customer_id", "churn", "amount", "side"]
    outliers_df = workspace.table("profile_outliers").read().select(columns)
    assert_matches_sql(outliers_df, profiling_sql.BOX_OUTLIERS, awkward_dir)
