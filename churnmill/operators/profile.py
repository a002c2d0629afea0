"""Data profiling: null counts, category frequencies and distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from churnmill.functions.numbers import parse_decimal
from churnmill.operators.cleaning import coerce_numeric, null_non_finite
from churnmill.operators.keyed import lookup_join
from churnmill.operators.ordered import overall, position, scan_groups
from churnmill.session import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def aggregate_columns(
    df: DataFrame, aggregates: Mapping[str, Sequence[Column]], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute identically named aggregates for many columns in one pass, with one row per group and ``column_name``."""
    entries = [
        struct(lit(name).alias("column_name"), *agg_exprs)
        for name, agg_exprs in aggregates.items()
    ]
    wide_df = df.groupBy(*keys).agg(array(*entries).alias("_entries"))
    return wide_df.select(*keys, inline("_entries"))


def unpivot_by_type(
    df: DataFrame,
    columns: Sequence[str],
    numeric_columns: Sequence[str],
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and ``column_name``, with strings in ``category`` and numbers in ``amount``."""
    # The cast also makes both fields nullable. Otherwise unpivot takes nullability from the first column,
    # which may be non-nullable.
    struct_type = "struct<category: string, amount: double>"
    null_value = lit(None)
    fields = {
        name: [null_value, name] if name in numeric_columns else [name, null_value]
        for name in columns
    }
    structs = [
        struct(pair).cast(struct_type).alias(name) for name, pair in fields.items()
    ]
    long_df = coerce_numeric(df, numeric_columns).unpivot(
        list(id_columns), structs, "column_name", "_cell"
    )
    return long_df.select(*id_columns, "column_name", "_cell.*")


def null_counts(
    df: DataFrame, columns: Sequence[str], numeric_text: Sequence[str] = ()
) -> DataFrame:
    """Count nulls and NaNs per column, before and after parsing the ``numeric_text`` columns."""
    dtypes = dict(df.dtypes)

    def build_aggregates(name: str) -> list[Column]:
        is_missing = isnull(name)
        if dtypes[name] in ("double", "float"):
            is_missing = is_missing | isnan(name)
        is_missing_after_parse = (
            parse_decimal(col(name)).isNull() if name in numeric_text else is_missing
        )
        return [
            count("*").alias("row_count"),
            count_if(is_missing).alias("missing_before"),
            count_if(is_missing_after_parse).alias("missing_after"),
        ]

    return aggregate_columns(df, {name: build_aggregates(name) for name in columns})


def category_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows by ``column_name``, non-null ``category`` and the ``group_by`` columns."""
    return (
        df.unpivot(list(group_by), list(columns), "column_name", "category")
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category", *group_by)
        .agg(count("*").alias("row_count"))
    )


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, share and rank of each column's values, ranked by descending frequency."""
    ranked_df = scan_groups(
        materialize(category_counts(df, columns)),
        ["column_name"],
        [-col("row_count"), col("category")],
        column_rows=overall(F.sum, "row_count"),
        frequency_rank=position(),
    )
    share = col("row_count") / col("column_rows")
    return ranked_df.select(
        "column_name",
        "category",
        "row_count",
        share.alias("row_share"),
        F.round(100 * share, 1).alias("share_percent"),
        "frequency_rank",
    )


def category_by_class(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Cross-tabulate categories and classes, with each count's share of its class and of its category."""
    counts_df = materialize(
        category_counts(df.filter(col(label_col).isNotNull()), columns, [label_col])
    )
    shares_df = counts_df
    for share_col, group_col in (
        ("share_in_class", label_col),
        ("share_in_category", "category"),
    ):
        keys = ["column_name", group_col]
        totals_df = counts_df.groupBy(*keys).agg(F.sum("row_count").alias(share_col))
        shares_df = lookup_join(shares_df, totals_df, keys).withColumn(
            share_col, col("row_count") / col(share_col)
        )
    return shares_df


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the non-null count and a HyperLogLog distinct count estimate per group and column."""

    def build_aggregates(name: str) -> list[Column]:
        # Hash the values first because the sketch rejects doubles and ignores empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        estimate = hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS))
        return [
            count(name).alias("value_count"),
            least(estimate, count(name)).alias("distinct_estimate"),
        ]

    return aggregate_columns(
        null_non_finite(df), {name: build_aggregates(name) for name in columns}, keys
    )
