"""Skew-tolerant deduplication, top-N selection and joins by key."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, max_by, octet_length, struct

from churnmill.session import materialize

BROADCAST_ROWS = 20_000
BROADCAST_BYTES = 8 << 20


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, treating nulls as lowest.

    Each task reduces a key to one row before the shuffle. In streaming, that row is the aggregation state.
    """
    if not df.isStreaming:
        return top_per_key(df, keys, list(map(desc, order_by)), 1, "_rank").drop(
            "_rank"
        )
    value_cols = [name for name in df.columns if name not in keys]
    latest_record = max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    return df.groupBy(*keys).agg(latest_record).select(*keys, "_winner.*")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first ``count`` rows for each key, numbered from 1 in the column ``rank``.

    Spark's window group limit keeps only ``count`` rows per key in each task before the shuffle, so
    a hot key does not overload a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= count)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``table`` using null-safe equality.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime, and otherwise splits skewed
    partitions across tasks. Splitting requires each side to have its own shuffle, which a table
    just aggregated by the join keys would lack in a plain equi-join. The null-safe condition
    requires a different partitioning and so forces that shuffle.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        operator.and_, (col(a).eqNullSafe(col(b)) for a, b in lookup_keys.items())
    )
    return df.join(table.withColumnsRenamed(lookup_keys), join_condition, how).drop(
        *lookup_keys.values()
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize ``table`` and add a broadcast hint if it is within the row and byte limits.

    Spark overestimates the output size of an aggregation over a large table, and would shuffle the other
    side of the join before learning the actual size. Measuring first avoids that shuffle.
    """
    materialized_df = materialize(table)
    row_sizes = (
        materialized_df.select(octet_length(struct("*").cast("string")))
        .limit(BROADCAST_ROWS + 1)
        .collect()
    )
    is_small = (
        len(row_sizes) <= BROADCAST_ROWS
        and sum(size for (size,) in row_sizes) <= BROADCAST_BYTES
    )
    return broadcast(materialized_df) if is_small else materialized_df
