"""Exact quantiles by sketch-guided selection, without sorting or storing all the values.

The first pass builds a quantile sketch per group, which bounds each target rank to a narrow value range
(a bracket) covering a few hundredths of a percent of the rows. The second pass creates one bucket per distinct
value inside the brackets and one per gap outside them. Ranking these few buckets gives the exact order statistics.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    ceil,
    col,
    least,
    percentile_approx,
    size,
    when,
)

from churnmill.operators.keyed import broadcast_if_small, lookup_join
from churnmill.operators.ordered import scan_groups, so_far
from churnmill.session import materialize

# The sketch's relative rank error is 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# Bracket half-width around the quantile for each attempt, as a fraction of the ranks.
_BRACKET_MARGINS = (2 / SKETCH_ACCURACY, 0.02, 1.0)


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each group's ``value_count``, ``extra_aggs`` and one exact quantile of ``amount`` per probability.

    ``amount`` must be finite. Quantiles are linearly interpolated at position (n - 1) * p. The second-pass counts
    verify that every target rank fell inside its bracket. If any did not, both passes are retried with wider brackets.
    """
    for margin in _BRACKET_MARGINS:
        edges = [
            min(max(p + offset, 0.0), 1.0)
            for p in probabilities.values()
            for offset in (-margin, margin)
        ]
        sketch = percentile_approx("amount", edges, SKETCH_ACCURACY).alias("edges")
        stats_df = broadcast_if_small(
            values.groupBy(*keys).agg(
                F.count("*").alias("value_count"), *extra_aggs, sketch
            )
        )
        buckets_df = bracket_cells(
            lookup_join(values, stats_df, keys), keys, len(probabilities)
        )
        ranked_df = scan_groups(
            buckets_df, keys, [col("lowest")], end=so_far(F.sum, "weight")
        )
        quantiles = (
            _interpolate_quantile(p).alias(name) for name, p in probabilities.items()
        )
        result_df = materialize(
            lookup_join(ranked_df, stats_df, keys)
            .groupBy(stats_df.drop("edges").columns)
            .agg(*quantiles)
        )
        if result_df.filter(
            size(array_compact(array(*probabilities))) < len(probabilities)
        ).isEmpty():
            return result_df
    raise ValueError("Some amounts are null, or they changed between two scans.")


def bracket_cells(values: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Group rows into one bucket per distinct ``amount`` inside the brackets and one per gap outside them.

    ``edges`` holds the lower and upper bounds of ``count`` brackets. Each bucket has its row count as ``weight``,
    and its minimum and maximum amount as ``lowest`` and ``highest``.
    """
    amount = col("amount")
    brackets = [(col("edges")[2 * i], col("edges")[2 * i + 1]) for i in range(count)]
    # The largest value inside any bracket that is less than or equal to this amount.
    floor = array_max(
        array(*(when(amount >= low, least(amount, high)) for low, high in brackets))
    )
    grouped = values.groupBy(
        *keys, floor.alias("floor"), (floor == amount).alias("is_inside")
    )
    agg_exprs = (
        F.count("*").alias("weight"),
        F.min(amount).alias("lowest"),
        F.max(amount).alias("highest"),
    )
    return grouped.agg(*agg_exprs).drop("floor", "is_inside")


def _interpolate_quantile(share: float) -> Column:
    index = (col("value_count") - 1) * share
    low = _amount_at(F.floor(index))
    high = _amount_at(ceil(index))
    return low + (index - F.floor(index)) * (high - low)


def _amount_at(index: Column) -> Column:
    """Return the amount at a zero-based rank, or null if it is in the interior of a bucket with several values."""
    first = col("end") - col("weight")
    last = col("end") - 1
    lowest = col("lowest")
    highest = col("highest")
    is_highest = (index == last) | (index.between(first, last) & (lowest == highest))
    return F.max(when(index == first, lowest).when(is_highest, highest))
