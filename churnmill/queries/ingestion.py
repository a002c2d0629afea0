"""Ingestion queries: CSV extract loading, invalid record quarantine and change feed upserts."""

from pyspark.sql import DataFrame, SparkSession

from churnmill.operators.feed import with_merge_actions
from churnmill.plans import preparation
from churnmill.queries.common import REQUEST
from churnmill.schema import ADD_ON_COUNT, CUSTOMER_COLUMNS, ROW_ID, SPLIT
from churnmill.sources.datasets import read_table, table_path
from churnmill.sources.extracts import infer_types, read_lines
from churnmill.sources.headers import describe_columns, parse_file_headers
from churnmill.sources.workspace import Workspace


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV extracts into the typed raw table and read it back by name."""
    with Workspace.scratch(spark) as workspace:
        raw_table = preparation.land_extracts(
            workspace, table_path(data_dir, "extract_lines"), REQUEST
        )
        return spark.table(raw_table.name).drop(ROW_ID)


def csv_ingest_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts by header, without a predefined schema, and describe the resulting columns."""
    extracts_path = table_path(data_dir, "extract_lines")
    with Workspace.scratch(spark) as workspace:
        raw_table, _ = preparation.ingest_by_header(workspace, extracts_path, REQUEST)
        return describe_columns(
            spark.table(raw_table.name),
            parse_file_headers(read_lines(spark, extracts_path)),
        )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file, showing where a malformed value turns a numeric column into a string."""
    return infer_types(read_table(spark, data_dir, "extract_lines"))


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only valid records and return the quarantined lines with their rejection reasons."""
    with Workspace.scratch(spark) as workspace:
        _, quarantine_table = preparation.ingest_valid_extracts(
            workspace, table_path(data_dir, "extract_lines"), REQUEST
        )
        return quarantine_table.read()


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the training table: cleaned extracts with derived features and split assignments."""
    with Workspace.scratch(spark) as workspace:
        training_table = preparation.prepare_training_table(
            workspace, table_path(data_dir, "extract_lines"), REQUEST
        )
        return spark.table(training_table.name).drop(ROW_ID)


def merge_subscriber_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the raw table and return the latest record for each customer."""
    with Workspace.scratch(spark) as workspace:
        workspace.table(preparation.RAW_TABLE).overwrite(
            read_table(spark, data_dir, "subscribers"), "land"
        )
        merged_table = preparation.merge_feed(
            workspace, read_table(spark, data_dir, "subscriber_feed"), REQUEST
        )
        actions_df = with_merge_actions(
            merged_table.read(), preparation.get_latest_events_table(workspace).read()
        )
    return actions_df.select(*CUSTOMER_COLUMNS, "merge_action", "event_id")


def refresh_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an initial training table, refresh it with the extracts and feed, and return the second version."""
    extracts_path = table_path(data_dir, "extract_lines")
    feed_df = read_table(spark, data_dir, "subscriber_feed")
    with Workspace.scratch(spark) as workspace:
        workspace.table(preparation.RAW_TABLE).overwrite(
            read_table(spark, data_dir, "subscribers"), "land"
        )
        preparation.refresh_training_table(workspace, "first")
        training_table = preparation.refresh_training_table(
            workspace, REQUEST, extracts_path, feed_df
        )
        return spark.table(training_table.name).select(
            *CUSTOMER_COLUMNS, ADD_ON_COUNT, "source", SPLIT, "previous_split"
        )
