"""Forward as-of join that matches each row to the next event for its key and tolerates skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from churnmill.operators.ordered import after, scan_groups


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    tiebreak: Column,
) -> DataFrame:
    """Add a ``next_event`` struct: the earliest strictly later event with the same keys, or null if none.

    Ties on event time go to the lowest ``tiebreak``. Null keys and timestamps never match. An event may
    match many rows, and no input row is dropped or duplicated.

    To avoid a range join, rows and events are unioned into one timeline per key and scanned in reverse.
    """
    timestamp = col("_moment")
    left_df = df.select(
        *keys, col(row_time_col).alias("_moment"), struct("*").alias("_row")
    )
    candidate = struct(
        col(event_time_col).alias("time"),
        tiebreak.alias("tiebreak"),
        struct("*").alias("event"),
    )
    right_df = events.dropna(subset=[*keys, event_time_col]).select(
        *keys, event_time_col, candidate
    )
    timeline = left_df.unionByName(
        right_df.toDF(*keys, "_moment", "_offer"), allowMissingColumns=True
    )
    # Events sort before rows with the same timestamp, so only later events match. Other ties don't affect the result.
    scanned = scan_groups(
        timeline, keys, [timestamp, isnull("_offer")], _next=after(F.min, "_offer")
    )
    next_event = when(timestamp.isNotNull(), col("_next.event")).alias("next_event")
    return scanned.filter(isnull("_offer")).select("_row.*", next_event)
