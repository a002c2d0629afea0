"""Skew-tolerant running sums, maxima and minima within ordered groups of any size.

A window function sorts each group in a single task. ``scan_groups`` uses a plain window only for groups
whose measured size is within the per-task row threshold. It range-partitions larger groups into slices,
scans each slice independently, and merges in the carry: the aggregate from the group's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from churnmill.operators.keyed import broadcast_if_small, lookup_join
from churnmill.session import materialize

# Groups up to this many rows are never worth slicing. The Spark config key overrides the default.
HOT_GROUP_SETTING = "spark.churnmill.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 100_000

# Upper bound on the average rows per task, even if the session has few shuffle partitions.
_MAX_ROWS_PER_TASK = 20_000_000

_SLICE_COLUMN = "_slice"
_SLICES_PER_TASK = 4

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class Scan:
    """``F.sum``, ``F.max`` or ``F.min`` of a value over a window frame (``span``) within the row's group."""

    aggregate: Aggregate
    value: Column | str
    span: str


def so_far(aggregate: Aggregate, value: Column | str) -> Scan:
    """Aggregate over the current row and all preceding rows."""
    return Scan(aggregate, value, "so_far")


def before(aggregate: Aggregate, value: Column | str) -> Scan:
    """Aggregate over all preceding rows; null for the first row."""
    return Scan(aggregate, value, "before")


def after(aggregate: Aggregate, value: Column | str) -> Scan:
    """Aggregate over all following rows; null for the last row."""
    return Scan(aggregate, value, "after")


def overall(aggregate: Aggregate, value: Column | str) -> Scan:
    """Aggregate over the whole group."""
    return Scan(aggregate, value, "overall")


def position() -> Scan:
    """Return a scan for the one-based row number within the group."""
    return so_far(F.sum, lit(1))


def scan_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], **scans: Scan
) -> DataFrame:
    """Add one column per scan. ``order_by`` is ascending and must have no ties within a group.

    ``df`` is materialized once and reused both to count group sizes and to run the scans.
    """
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = materialize(df)
    group_sizes_df = df.groupBy(*keys).count()
    max_group_rows, total_rows = group_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    min_threshold = int(
        df.sparkSession.conf.get(HOT_GROUP_SETTING, str(_DEFAULT_HOT_GROUP_ROWS))
    )
    num_tasks = max(num_tasks, (total_rows or 0) // _MAX_ROWS_PER_TASK + 1)
    if not total_rows or max_group_rows <= max(min_threshold, total_rows / num_tasks):
        return _scan_unsliced(df, keys, order_by, scans)
    if not keys:
        return _scan_sliced(df, keys, order_by, scans, num_tasks)
    # Each hot group exceeds the average rows per task, so there are fewer hot keys than tasks.
    hot_keys_df = broadcast_if_small(
        group_sizes_df.filter(
            col("count") > max(min_threshold, total_rows / num_tasks)
        ).drop("count")
    )
    unskewed_df = _scan_unsliced(
        lookup_join(df, hot_keys_df, keys, "left_anti"), keys, order_by, scans
    )
    return unskewed_df.unionByName(
        _scan_sliced(
            lookup_join(df, hot_keys_df, keys, "left_semi"),
            keys,
            order_by,
            scans,
            num_tasks,
        )
    )


def _scan_unsliced(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    scans: dict[str, Scan],
) -> DataFrame:
    return df.withColumns(
        {name: _window_aggregate(scan, keys, order_by) for name, scan in scans.items()}
    )


def _scan_sliced(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    scans: dict[str, Scan],
    num_tasks: int,
) -> DataFrame:
    # Range bounds come from a sample, so materialize the slice IDs to keep them consistent across both uses.
    partitioned_df = df.repartitionByRange(
        num_tasks * _SLICES_PER_TASK, *keys, *order_by
    )
    sliced_df = materialize(
        partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())
    )
    slice_keys = [*keys, _SLICE_COLUMN]
    # Only a slice's first and last groups can span other slices, so there are at most two carry rows per slice.
    carry_df = broadcast_if_small(_compute_slice_carries(sliced_df, keys, scans))
    with_carry_df = lookup_join(
        _scan_unsliced(sliced_df, slice_keys, order_by, scans), carry_df, slice_keys
    )
    merged_cols = {
        name: _merge_carry(scan, col(name), col(_carry_column_name(name)))
        for name, scan in scans.items()
    }
    return with_carry_df.withColumns(merged_cols).drop(
        _SLICE_COLUMN, *map(_carry_column_name, scans)
    )


def _window_aggregate(
    scan: Scan, keys: Sequence[str], order_by: Sequence[Column]
) -> Column:
    # Compute "after" as "before" in reverse order: Spark evaluates a shrinking frame in quadratic time.
    sort_cols = (
        [column.desc() for column in order_by] if scan.span == "after" else order_by
    )
    frame_end = {"so_far": Window.currentRow, "overall": Window.unboundedFollowing}.get(
        scan.span, -1
    )
    window_spec = (
        Window.partitionBy(*keys)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return scan.aggregate(scan.value).over(window_spec)


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"


def _compute_slice_carries(
    sliced_df: DataFrame, keys: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Compute the cross-slice aggregates to merge into each slice, for groups that span multiple slices."""
    slice_totals_df = sliced_df.groupBy(*keys, _SLICE_COLUMN).agg(
        *(
            scan.aggregate(scan.value).alias(_carry_column_name(name))
            for name, scan in scans.items()
        )
    )
    carry_scans = {"_slices": overall(F.sum, lit(1))}
    for name, scan in scans.items():
        span = "before" if scan.span == "so_far" else scan.span
        carry_scans[_carry_column_name(name)] = Scan(
            scan.aggregate, _carry_column_name(name), span
        )
    return (
        _scan_unsliced(slice_totals_df, keys, [col(_SLICE_COLUMN)], carry_scans)
        .filter(col("_slices") > 1)
        .drop("_slices")
    )


def _merge_carry(scan: Scan, slice_value: Column, carry: Column) -> Column:
    if scan.span == "overall":
        return coalesce(carry, slice_value)
    if scan.aggregate is F.sum:
        return coalesce(slice_value + carry, slice_value, carry)
    return {F.max: greatest, F.min: least}[scan.aggregate](slice_value, carry)
