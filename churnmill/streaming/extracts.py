"""Streaming ingestion and cleaning of extract files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from churnmill.functions.labels import is_churner
from churnmill.operators.cleaning import engineer_features
from churnmill.schema import ADD_ON_COUNT, EXTRACT_LINES_SCHEMA
from churnmill.sources.datasets import create_local_df
from churnmill.sources.extracts import add_line_numbers, parse_records
from churnmill.sources.workspace import Workspace
from churnmill.streaming.running import RunningStream, start


def ingest_extracts(
    workspace: Workspace,
    lines_df: DataFrame,
    name: str = "streamed_features",
    interval: str | None = None,
) -> RunningStream:
    """Parse and clean the lines from ``stream_lines`` and append the records to a table exactly once."""

    def clean_batch(batch_df: DataFrame) -> DataFrame:
        return engineer_features(parse_records(batch_df, ["file_name", "line_no"]))

    sink = workspace.log(
        name,
        clean_batch(create_local_df(workspace.spark, [], EXTRACT_LINES_SCHEMA)).schema,
    )

    def write_batch(batch_df: DataFrame, request_id: str) -> None:
        sink.append(clean_batch(add_line_numbers(batch_df)), request_id)

    return RunningStream(
        start(lines_df, workspace, name, sink, write_batch, interval), sink.read
    )


def summarize_files(records_df: DataFrame) -> DataFrame:
    """Return summary counts of the ingested records for each source file."""
    return records_df.groupBy("file_name").agg(
        count("*").alias("record_count"),
        count_if(is_churner()).alias("churners"),
        count_if(isnull("total_charges")).alias("missing_total_charges"),
        F.sum(ADD_ON_COUNT).alias("optional_services"),
    )
