"""Quantiles, box plot statistics and kernel density estimates for numeric columns.

Exact quartiles use ``exact_quantiles``, which shuffles only the values near each quartile. Spark's
built-in ``percentile`` would hold all of a group's values in one task's memory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    stddev_samp,
    when,
)

from churnmill.operators.cleaning import coerce_numeric
from churnmill.operators.keyed import broadcast_if_small, lookup_join
from churnmill.operators.ordered import overall, scan_groups, so_far
from churnmill.operators.profile import aggregate_columns
from churnmill.operators.selection import SKETCH_ACCURACY, exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
IQR_MULTIPLIER = 1.5

GRID_POINTS = 200
_GRID_MARGIN = 3
_NEGLIGIBLE_DENSITY = 1e-12
# A Gaussian kernel underflows to 0 in double precision at this many bandwidths from its centre.
_KERNEL_CUTOFF = 40


def amounts(
    rows: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``measure`` and ``amount``, parsing strings and keeping only finite values."""
    long_df = coerce_numeric(rows, columns).unpivot(
        list(id_columns), list(columns), "measure", "amount"
    )
    return long_df.filter(col("amount").isNotNull())


def collapse_to_weights(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct amount, with its row count as ``weight``."""
    return values.groupBy(*keys, "amount").agg(count("*").alias("weight"))


def cut_points(
    weighted_values: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Compute each group's quantile bucket boundaries as the sorted array ``cuts``.

    In a group of n values, the k-th cut is the amount with rank ceil(k * n / num_buckets).
    """
    first_cut = expr(f"((last_rank - weight) * {num_buckets}) div value_count + 1")
    last_cut = least(
        expr(f"(last_rank * {num_buckets}) div value_count"), lit(num_buckets - 1)
    )
    rank_aggregates = {
        "last_rank": so_far(F.sum, "weight"),
        "value_count": overall(F.sum, "weight"),
    }
    return (
        scan_groups(weighted_values, keys, [col("amount")], **rank_aggregates)
        .filter(first_cut <= last_cut)
        .select(*keys, "amount", explode(sequence(first_cut, last_cut)))
        .groupBy(*keys)
        .agg(sort_array(collect_list("amount")).alias("cuts"))
    )


def numeric_summary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    stat_functions = {
        "mean": avg,
        "std": stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    extra_aggregates = (
        agg_func("amount").alias(name) for name, agg_func in stat_functions.items()
    )
    summary = exact_quantiles(
        amounts(rows, columns), ["measure"], QUARTILES, *extra_aggregates
    ).select(
        col("measure").alias("column_name"),
        "value_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )
    column_names_df = rows.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return column_names_df.join(summary, "column_name", "left").fillna(
        {"value_count": 0}
    )


def approx_percentiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each column's percentiles in a single pass that shuffles only the quantile sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    aggregates = {
        name: [
            count(name).alias("value_count"),
            percentile_approx(name, fractions, SKETCH_ACCURACY).alias("estimates"),
        ]
        for name in columns
    }
    return (
        aggregate_columns(coerce_numeric(rows, columns), aggregates)
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percentile_no"))
        .select(
            "column_name",
            "percentile_no",
            "value_count",
            get("estimates", col("index")).alias("estimate"),
        )
    )


def _unpivot_by_class(
    rows: DataFrame,
    columns: Sequence[str],
    label_col: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    return amounts(
        rows.filter(col(label_col).isNotNull()), columns, [*id_columns, label_col]
    )


def _outlier_side() -> Column:
    fence_offset = IQR_MULTIPLIER * (col("p75") - col("p25"))
    amount = col("amount")
    return when(amount < col("p25") - fence_offset, "low").when(
        amount > col("p75") + fence_offset, "high"
    )


def _compute_whiskers(
    values: DataFrame, quartiles: DataFrame, keys: Sequence[str]
) -> DataFrame:
    inlier_amount = when(_outlier_side().isNull(), col("amount"))
    return (
        lookup_join(values, broadcast_if_small(quartiles), keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            *(F.max(name).alias(name) for name in QUARTILES),
            least(F.min(inlier_amount), F.max("p25")).alias("lower_whisker"),
            greatest(F.max(inlier_amount), F.max("p75")).alias("upper_whisker"),
            count_if(inlier_amount.isNull()).alias("outlier_count"),
        )
    )


def box_stats(rows: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each measure and class."""
    keys = ["measure", label_col]
    values = _unpivot_by_class(rows, columns, label_col)
    return _compute_whiskers(values, exact_quantiles(values, keys, QUARTILES), keys)


def approx_box_stats(
    rows: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute ``box_stats`` from approximate quartiles, in two scans and without shuffling raw values."""
    keys = ["measure", label_col]
    values = _unpivot_by_class(rows, columns, label_col)
    estimates = percentile_approx("amount", list(QUARTILES.values()), SKETCH_ACCURACY)
    quartiles = values.groupBy(*keys).agg(
        *(estimates[i].alias(name) for i, name in enumerate(QUARTILES))
    )
    return _compute_whiskers(values, quartiles, keys)


def box_outliers(
    rows: DataFrame,
    columns: Sequence[str],
    label_col: str,
    id_columns: Sequence[str],
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Return the values outside their class's IQR fences, with ``id_columns`` and a low/high ``side``.

    Pass the result of ``box_stats`` as ``quartiles`` to avoid recomputing them.
    """
    keys = ["measure", label_col]
    values = _unpivot_by_class(rows, columns, label_col, id_columns)
    if quartiles is None:
        quartiles = exact_quantiles(values, keys, QUARTILES)
    with_quartiles = lookup_join(
        values, broadcast_if_small(quartiles.select(*keys, "p25", "p75")), keys
    )
    classified = with_quartiles.select(*values.columns, _outlier_side().alias("side"))
    return classified.filter(col("side").isNotNull())


def density_by_class(
    rows: DataFrame,
    column: str,
    label_col: str,
    classes: Sequence[str],
    bins_per_bandwidth: int | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per class on an evenly spaced grid, using Scott's rule.

    Equal values share one weighted kernel. If ``bins_per_bandwidth`` is set, values are binned at that
    resolution and each bin gets one kernel centred on its mean; at 64, every point stays well within
    1% of the exact curve. Classes with fewer than two distinct values have no density and are omitted.
    """
    amount = col("amount")
    bandwidth = col("bandwidth")
    values = amounts(rows.filter(col(label_col).isin(*classes)), [column], [label_col])
    class_stats = (
        values.groupBy(label_col)
        .agg(
            count("*").alias("value_count"),
            (stddev_samp(amount) * F.pow(count("*"), -0.2)).alias("bandwidth"),
            F.min(amount).alias("lowest"),
            F.max(amount).alias("highest"),
        )
        .filter((col("lowest") < col("highest")) & (bandwidth > 0))
    )
    # Safe to broadcast: at most one row per requested class.
    with_stats = values.join(broadcast(class_stats), label_col)
    bin_key = amount
    if bins_per_bandwidth:
        bin_key = floor((amount - col("lowest")) / bandwidth * bins_per_bandwidth)
    kernels = with_stats.groupBy(*class_stats.columns, bin_key.alias("cell")).agg(
        count("*").alias("weight"),
        (avg(amount) if bins_per_bandwidth else F.min(amount)).alias("centre"),
        (F.min(amount) == F.min("lowest")).alias("is_first"),
    )

    grid_start = col("lowest") - _GRID_MARGIN * bandwidth
    grid_step = (col("highest") + _GRID_MARGIN * bandwidth - grid_start) / (
        GRID_POINTS - 1
    )
    # Evaluate each kernel only within its cutoff radius. The first covers the whole grid, so no point is missing.
    radius = when(col("is_first"), GRID_POINTS).otherwise(
        _KERNEL_CUTOFF * bandwidth / grid_step
    )
    centre_index = (col("centre") - grid_start) / grid_step
    first_index = greatest(floor(centre_index - radius), lit(0)).cast("int")
    last_index = least(ceil(centre_index + radius), lit(GRID_POINTS - 1)).cast("int")
    grid_value = grid_start + col("point_no") * grid_step
    kernel_value = exp(-0.5 * F.pow((grid_value - col("centre")) / bandwidth, 2))
    normalizer = col("value_count") * bandwidth * math.sqrt(2 * math.pi)
    density = F.sum(col("weight") * kernel_value / normalizer)
    # Don't zero small binned densities: the error bound is relative to the peak, which one huge outlier can make tiny.
    min_density = 0.0 if bins_per_bandwidth else _NEGLIGIBLE_DENSITY
    return (
        kernels.withColumn("point_no", explode(sequence(first_index, last_index)))
        .groupBy(label_col, "point_no")
        .agg(
            F.max(bandwidth).alias("bandwidth"),
            F.max(grid_value).alias("grid_value"),
            when(density < min_density, 0.0).otherwise(density).alias("density"),
        )
    )
