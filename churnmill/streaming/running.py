"""Helpers for streams that resume from a workspace checkpoint and write each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from churnmill.sources.logs import Log
from churnmill.sources.workspace import Workspace


class RunningStream(NamedTuple):
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for a stream started without an interval to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    sink: Log,
    write_batch: Callable[[DataFrame, str], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, request_id)`` with each micro-batch's new or updated rows.

    ``write_batch`` is responsible for appending to ``sink``. A micro-batch is triggered every ``interval``,
    such as "1 minute". Without an interval, the stream processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        request_id = f"batch {batch_id}"
        with sink.listed_once():
            if sink.has(request_id):
                # The sink skips a replayed batch, but streaming state is only committed when the rows are consumed.
                batch_df.write.format("noop").mode("overwrite").save()
            write_batch(batch_df, request_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", workspace.path("checkpoints", name)
    ).start()


def upsert_aggregates(
    agg_df: DataFrame,
    workspace: Workspace,
    name: str,
    keys: Sequence[str],
    interval: str | None,
) -> RunningStream:
    """Upsert the groups of a streaming aggregation into a table whenever they change."""
    sink = workspace.log(name, agg_df.schema, keys)
    return RunningStream(
        start(agg_df, workspace, name, sink, sink.append, interval), sink.read
    )
