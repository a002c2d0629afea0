"""Ingest extracts and feed events into the raw table, and publish the training table."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, size
from pyspark.sql.types import StructType

from churnmill.operators.cleaning import engineer_features
from churnmill.operators.feed import EXTRACT_ORDER, current_records, latest_events
from churnmill.operators.splits import assign_split
from churnmill.schema import (
    CUSTOMER_COLUMNS,
    CUSTOMER_ID,
    CUSTOMER_SCHEMA,
    FEED_SCHEMA,
    ROW_ID,
    SPLIT,
)
from churnmill.session import materialize
from churnmill.sources.datasets import create_local_df
from churnmill.sources.extracts import validate_records, parse_records, read_lines
from churnmill.sources.headers import (
    conform_to_schema,
    parse_file_headers,
    header_mismatches,
    parse_records_by_header,
)
from churnmill.sources.logs import Log
from churnmill.sources.tables import Table
from churnmill.sources.workspace import Workspace

RAW_TABLE = "subscribers"
TRAINING_TABLE = "training"
QUARANTINE_TABLE = "quarantined_lines"
MISMATCH_TABLE = "header_mismatches"

TRAINING_DESCRIPTION = (
    "One row per landed customer record, with parsed charges, the number of optional services "
    "and a train/test split. Nothing is imputed or aggregated."
)

logger = logging.getLogger(__name__)


def land_extracts(
    workspace: Workspace, location: str, request: str, raw_table: str = RAW_TABLE
) -> Table:
    """Overwrite the raw table with all records from the extracts. The table's schema must not change.

    If a feed was previously merged into the table, its latest events are reapplied on top of the new records.
    """
    table = workspace.table(raw_table)
    if not table.resume(request):
        lines_df = read_lines(workspace.spark, location)
        _overwrite_raw_table(
            workspace,
            raw_table,
            parse_records(lines_df, [col("line_id").alias(ROW_ID)]),
            request,
        )
    return table


def _overwrite_raw_table(
    workspace: Workspace, raw_table: str, records_df: DataFrame, request: str
) -> None:
    events_table = get_latest_events_table(workspace, raw_table)
    if events_table.versions():
        _quarantine_unidentified_records(
            workspace, [records_df], f"{raw_table} {request}"
        )
        records_df = current_records(records_df, None, events_table.read()).drop(
            "source"
        )
    workspace.table(raw_table).overwrite(records_df, request)


def ingest_valid_extracts(
    workspace: Workspace,
    location: str,
    request: str,
    raw_table: str = RAW_TABLE,
    quarantine_table: str = QUARANTINE_TABLE,
) -> tuple[Table, Table]:
    """Ingest extracts like ``land_extracts``, but write invalid lines to a quarantine table with a rejection reason."""
    raw = workspace.table(raw_table)
    quarantine = workspace.table(quarantine_table)
    if not (quarantine.resume(request) and raw.resume(request)):
        lines_df = read_lines(workspace.spark, location)
        validated_df = validate_records(lines_df)
        is_valid = isnull("reason")
        quarantine.overwrite(
            validated_df.filter(~is_valid).select(*lines_df.columns, "reason"), request
        )
        valid_df = validated_df.filter(is_valid).select(
            col("line_id").alias(ROW_ID), *CUSTOMER_COLUMNS
        )
        _overwrite_raw_table(workspace, raw_table, valid_df, request)
    return raw, quarantine


def ingest_by_header(
    workspace: Workspace,
    location: str,
    request: str,
    raw_table: str = RAW_TABLE,
    mismatch_table: str = MISMATCH_TABLE,
    declared: StructType | None = None,
) -> tuple[Table, Table]:
    """Overwrite the raw table from CSV files with arbitrary columns in any order.

    Fields are matched by header name and types are inferred. Each row gets a ``row_id`` that is stable across
    reruns. The second returned table lists the files whose header is missing or differs from the ``declared``
    schema (by default, from the most common header).

    Raises ``SchemaMismatchError`` if the existing table has different columns or types, unless a schema is
    declared. In that case, readers use ``conform_to_schema`` to get the declared schema regardless of the input.
    """
    table = workspace.table(raw_table)
    report = workspace.table(mismatch_table)
    if not (report.resume(request) and table.resume(request)):
        lines_df = read_lines(workspace.spark, location)
        headers = parse_file_headers(lines_df)
        report.overwrite(
            header_mismatches(headers, declared.names if declared else None), request
        )
        table.overwrite(
            parse_records_by_header(lines_df, headers, declared),
            request,
            replace_schema=bool(declared),
        )
    return table, report


def prepare_by_header(
    workspace: Workspace,
    location: str,
    request: str,
    raw_table: str = RAW_TABLE,
    training_table: str = TRAINING_TABLE,
    declared: StructType = CUSTOMER_SCHEMA,
) -> Table:
    """Prepare the training table like ``prepare_training_table``, allowing reordered, missing or extra CSV columns.

    Files are staged with inferred types in ``<raw_table>_as_delivered``, then conformed to the ``declared`` schema
    and written to the raw table. The schema must include the customer columns; any others in it are published too.
    """
    staging, report = ingest_by_header(
        workspace, location, request, f"{raw_table}_as_delivered", declared=declared
    )
    has_header = col("has_header")
    mismatch_conditions = [
        ~has_header,
        has_header & (size("missing") > 0),
        size("extra") > 0,
    ]
    counts = (
        report.read(report.version_for(request))
        .agg(*map(count_if, mismatch_conditions))
        .first()
    )
    if any(counts):
        logger.warning(
            "%d files were skipped, %d lack columns and %d have extra ones; see %s.",
            *counts,
            report.name,
        )
    _overwrite_raw_table(
        workspace,
        raw_table,
        conform_to_schema(staging.read(staging.version_for(request)), declared),
        request,
    )
    raw = workspace.table(raw_table)
    raw_df = raw.read(raw.version_for(request))
    description = workspace.table(training_table).description() or TRAINING_DESCRIPTION
    return publish_training_table(
        workspace, raw_df, request, training_table, description, declared.names
    )


def publish_training_table(
    workspace: Workspace,
    raw_df: DataFrame,
    request: str,
    training_table: str = TRAINING_TABLE,
    description: str | None = None,
    columns: Sequence[str] = CUSTOMER_COLUMNS,
) -> Table:
    """Clean and split raw records and publish their ``columns`` as the training table's next version.

    The table keeps its description unless a new one is given.
    """
    table = workspace.table(training_table)
    prepared_df = assign_split(engineer_features(raw_df.select(ROW_ID, *columns)))
    version = table.overwrite(
        prepared_df, request, replace_schema=True, description=description
    )
    logger.info(
        "Version %d of %s has the shares %s.",
        version,
        table.name,
        split_shares(table.read(version)),
    )
    return table


def split_shares(training_df: DataFrame) -> dict[str, float]:
    """Return the fraction of rows in each split."""
    counts = dict(training_df.groupBy(SPLIT).count().collect())
    return {
        split: count / sum(counts.values()) for split, count in sorted(counts.items())
    }


def prepare_training_table(
    workspace: Workspace,
    location: str,
    request: str,
    raw_table: str = RAW_TABLE,
    training_table: str = TRAINING_TABLE,
) -> Table:
    """Ingest the extracts and publish the training table, setting a default description if it has none.

    Records are not shuffled unless a previously merged feed has to be reapplied.
    """
    raw = land_extracts(workspace, location, request, raw_table)
    description = workspace.table(training_table).description() or TRAINING_DESCRIPTION
    return publish_training_table(
        workspace,
        raw.read(raw.version_for(request)),
        request,
        training_table,
        description,
    )


def unidentified_records(workspace: Workspace) -> Log:
    """Return the log of ingested rows and feed events that could not be merged because their customer id is null."""
    return workspace.log(
        "unidentified_records", f"{ROW_ID} bigint, {FEED_SCHEMA}", [ROW_ID, "event_id"]
    )


def get_latest_events_table(workspace: Workspace, raw_table: str = RAW_TABLE) -> Table:
    """Return the table of each customer's latest event, stored separately because the raw table's schema is fixed."""
    return workspace.table(f"{raw_table}_feed")


def _quarantine_unidentified_records(
    workspace: Workspace, source_dfs: Sequence[DataFrame], request: str
) -> None:
    quarantine_log = unidentified_records(workspace)
    null_id_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs
    ).filter(isnull(CUSTOMER_ID))
    quarantine_log.append(null_id_df.to(quarantine_log.schema).distinct(), request)


def _merge_latest_events(
    workspace: Workspace, feed: DataFrame | None, request: str, raw_table: str
) -> DataFrame:
    """Upsert ``feed``, if given, into the latest-events table and return the latest event for each customer."""
    events_table = get_latest_events_table(workspace, raw_table)
    existing_df = (
        events_table.read()
        if events_table.versions()
        else create_local_df(workspace.spark, [], FEED_SCHEMA)
    )
    if feed is None:
        return existing_df
    events_table.overwrite(
        latest_events(existing_df.unionByName(feed.to(existing_df.schema))).select(
            existing_df.columns
        ),
        request,
    )
    return events_table.read()


def merge_feed(
    workspace: Workspace, feed: DataFrame, request: str, raw_table: str = RAW_TABLE
) -> Table:
    """Upsert feed events into the raw table, leaving one current record per customer.

    Records with a null customer id are quarantined in ``unidentified_records``.
    """
    table = workspace.table(raw_table)
    if not table.resume(request):
        existing_df = table.read()
        _quarantine_unidentified_records(
            workspace, [existing_df, feed], f"{raw_table} {request}"
        )
        events_df = _merge_latest_events(workspace, feed, request, raw_table)
        table.overwrite(
            current_records(existing_df, None, events_df).select(existing_df.columns),
            request,
        )
    return table


def refresh_training_table(
    workspace: Workspace,
    request: str,
    location: str | None = None,
    feed: DataFrame | None = None,
    raw_table: str = RAW_TABLE,
    training_table: str = TRAINING_TABLE,
) -> Table:
    """Upsert new extracts and feed events into the raw table, and publish the next training table version.

    The new version has one row per customer, with the record's ``source`` and the ``previous_split``.
    Existing customers keep their split to prevent train/test leakage; a customer who had rows in both
    splits stays in train. Reapplying the same inputs is idempotent, so an interrupted refresh is safe
    to rerun.
    """
    raw = workspace.table(raw_table)
    training = workspace.table(training_table)
    if training.resume(request):
        return training
    existing_df, extracts_df = raw.read(), None
    source_dfs = [existing_df] if feed is None else [existing_df, feed]
    if location:
        extracts_df = parse_records(
            read_lines(workspace.spark, location), EXTRACT_ORDER
        )
        source_dfs.append(extracts_df.withColumnRenamed("line_id", ROW_ID))
    _quarantine_unidentified_records(workspace, source_dfs, f"{raw_table} {request}")
    current_df = materialize(
        current_records(
            existing_df,
            extracts_df,
            _merge_latest_events(workspace, feed, request, raw_table),
        )
    )
    raw.overwrite(current_df.select(existing_df.columns), request)

    empty_df = create_local_df(workspace.spark, [], "customer_id string, split string")
    previous_df = training.read() if training.versions() else empty_df
    previous_splits_df = previous_df.groupBy(CUSTOMER_ID).agg(
        F.max(SPLIT).alias("previous_split")
    )
    assigned_df = assign_split(engineer_features(current_df), key=[CUSTOMER_ID])
    merged_df = assigned_df.join(previous_splits_df, CUSTOMER_ID, "left").withColumn(
        SPLIT, coalesce("previous_split", SPLIT)
    )
    description = training.description() or TRAINING_DESCRIPTION
    version_df = merged_df.select(*assigned_df.columns, "previous_split")
    training.overwrite(
        version_df, request, replace_schema=True, description=description
    )
    return training
