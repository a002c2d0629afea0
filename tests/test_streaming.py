"""Test that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from churnmill import schema
from churnmill.models.loading import require_deployment
from churnmill.operators.feed import filter_new_events
from churnmill.queries import streams_sql
from churnmill.sources.datasets import read_table, stream_parquet
from churnmill.sources.folders import Folder
from churnmill.sources.registry import Registry
from churnmill.streaming import extracts, feed, registry
from tests import awkward
from tests.comparing import assert_matches_sql, sorted_rows
from tests.plans import get_output_row_counts

SCHEMAS = {
    "extract_lines": schema.EXTRACT_LINES_SCHEMA,
    "subscriber_feed": schema.FEED_SCHEMA,
    "score_log": schema.SCORE_LOG_SCHEMA,
    "run_metrics": schema.RUN_METRICS_SCHEMA,
    "alias_events": schema.ALIAS_EVENTS_SCHEMA,
}


@pytest.fixture
def deliver(spark, tmp_path, configured):
    """Return ``deliver(table, job)``, which streams the table's shuffled rows to the job in three files.

    The job restarts from its checkpoint as files arrive. After the first file, the checkpoint commit is
    deleted to force a replay of a batch that was already written. If ``fail_at`` names a log, a failure
    is injected once, just before the write to that log is committed.
    """

    def run(table, job, fail_at=None):
        rows = awkward.tables()[table]
        source_dir = tmp_path / table

        def process_available():
            with configured({"spark.sql.shuffle.partitions": "2"}):
                return job(
                    stream_parquet(spark, str(source_dir), SCHEMAS[table])
                ).result()

        def rename_or_fail(self, source, target, original_rename=Folder.rename):
            if self.path.endswith(f"/{fail_at}"):
                raise OSError("stopped on purpose")
            original_rename(self, source, target)

        for part in range(3):
            awkward.write_rows(source_dir / f"{part}.parquet", table, rows[part::3])
            if part == 0:
                process_available()
                (commit_file,) = tmp_path.glob("workspace/checkpoints/*/commits/0")
                commit_file.unlink()
                commit_file.with_name(".0.crc").unlink(missing_ok=True)
            elif part == 1 and fail_at:
                with pytest.MonkeyPatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="on purpose"
                ):
                    patch.setattr(Folder, "rename", rename_or_fail)
                    process_available()
        return process_available()

    return run


@pytest.fixture
def workspace(workspace, tmp_path):
    workspace.root = str(tmp_path / "workspace")
    return workspace


@pytest.fixture
def champion(workspace, awkward_dir):
    return require_deployment(
        Registry(workspace, awkward_dir), schema.PRODUCTION_MODEL, schema.CHAMPION
    )


def test_extracts_are_ingested_exactly_once(deliver, workspace, awkward_dir):
    records_df = deliver(
        "extract_lines", lambda df: extracts.ingest_extracts(workspace, df)
    )
    assert_matches_sql(
        extracts.summarize_files(records_df),
        streams_sql.STREAM_INGEST_EXTRACTS,
        awkward_dir,
    )


def test_events_are_scored_exactly_once(deliver, workspace, champion, awkward_dir):
    scored_df = deliver(
        "subscriber_feed",
        lambda df: feed.score_events(workspace, df, champion),
        "event_predictions",
    )
    assert_matches_sql(scored_df, streams_sql.STREAM_SCORE_FEED, awkward_dir)


def test_deduplication_scans_only_event_dates_in_batch(spark, workspace, configured):
    def make_events(start, end):
        """Generate events with IDs in ``[start, end)`` at a rate of 1,000 per day."""
        ids_df = spark.range(start, end, numPartitions=1).toDF("event_id")
        events_df = ids_df.selectExpr(
            "event_id",
            "timestamp_seconds(86.4 * event_id)::timestamp_ntz AS event_time",
        )
        return events_df.selectExpr("*", "date(event_time) AS event_date")

    event_log = workspace.log("events", make_events(0, 1).schema)
    for start in (0, 1000, 2000):
        event_log.append(make_events(start, start + 1000), str(start))
    with configured({"spark.sql.adaptive.enabled": "false"}):
        new_df = filter_new_events(make_events(2990, 3002), event_log.read())
        assert get_output_row_counts(new_df, "Scan parquet") == [1000]
        late_duplicate_result_df = filter_new_events(
            make_events(2990, 3002).union(make_events(5, 6)), event_log.read()
        )
        assert get_output_row_counts(late_duplicate_result_df, "Scan parquet") == [2000]
    assert (
        sorted_rows(new_df, "event_id")
        == sorted_rows(late_duplicate_result_df, "event_id")
        == [(3000,), (3001,)]
    )


def test_late_event_does_not_overwrite_newer_prediction(
    deliver, workspace, champion, awkward_dir
):
    latest_df = deliver(
        "subscriber_feed",
        lambda df: feed.upsert_latest_predictions(workspace, df, champion),
        "latest_predictions",
    )
    assert_matches_sql(
        latest_df.drop("model_version"),
        streams_sql.STREAM_LATEST_PREDICTIONS,
        awkward_dir,
    )


def test_late_events_update_daily_quality_metrics(deliver, workspace, awkward_dir):
    daily_df = deliver(
        "subscriber_feed",
        lambda df: feed.monitor_data_quality(workspace, df),
        "feed_quality",
    )
    assert_matches_sql(daily_df, streams_sql.STREAM_FEED_QUALITY, awkward_dir)


def test_late_scores_update_weekly_metrics(deliver, workspace, awkward_dir):
    weekly_df = deliver(
        "score_log",
        lambda df: registry.track_live_metrics(workspace, df),
        "live_metrics",
    )
    assert_matches_sql(weekly_df, streams_sql.STREAM_LIVE_METRICS, awkward_dir)


def test_best_run_is_reranked_when_its_metric_is_updated(
    spark, deliver, workspace, awkward_dir
):
    runs_df = read_table(spark, awkward_dir, "runs")
    best_runs_df = deliver(
        "run_metrics",
        lambda df: registry.track_best_runs(workspace, df, runs_df),
        "best_runs",
    )
    assert_matches_sql(best_runs_df, streams_sql.STREAM_BEST_RUN, awkward_dir)


def test_aliases_resolve_by_event_order_not_arrival_order(
    deliver, workspace, awkward_dir
):
    aliases_df = deliver(
        "alias_events",
        lambda df: registry.track_aliases(workspace, df),
        "current_aliases",
    )
    assert_matches_sql(aliases_df, streams_sql.STREAM_RESOLVE_ALIASES, awkward_dir)
