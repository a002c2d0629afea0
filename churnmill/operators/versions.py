"""Operators on table history: a DataFrame holding all versions of a table, identified by ``table_version``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
    when,
)

from churnmill.functions.values import row_hash
from churnmill.operators.cleaning import null_non_finite
from churnmill.schema import CUSTOMER_ID, ROW_ID, SPLIT, TABLE_VERSION


class UnknownVersionError(LookupError):
    """Raised when the requested table version does not exist."""


def latest_version(history: DataFrame) -> int | None:
    """Return the latest version number, or ``None`` if the history is empty."""
    return history.agg(F.max(TABLE_VERSION)).first()[0]


def last_two_versions(history: DataFrame) -> tuple[int | None, int | None]:
    """Return the previous and latest version numbers, with ``None`` for any that does not exist."""
    versions_df = history.select(TABLE_VERSION).distinct().orderBy(desc(TABLE_VERSION))
    latest, previous, *_ = [version for (version,) in versions_df.take(2)] + [
        None,
        None,
    ]
    return previous, latest


def filter_to_version(history: DataFrame, version: int | None) -> DataFrame:
    """Filter to one version with a literal predicate, so the scan can be pruned. ``None`` matches no rows."""
    return history.filter(col(TABLE_VERSION) == lit(version))


def pin_latest(history: DataFrame) -> DataFrame:
    """Return the latest version's rows as of this call, ignoring versions published later."""
    return filter_to_version(history, latest_version(history))


def pin_version(history: DataFrame, version: int) -> DataFrame:
    """Return the rows of ``version``, raising ``UnknownVersionError`` if there are none."""
    version_df = filter_to_version(history, version)
    if version_df.isEmpty():
        raise UnknownVersionError(f"The table has no version {version}.")
    return version_df


def fingerprint_versions(history: DataFrame) -> DataFrame:
    """Return each version's row counts and a content digest that ignores row order and row ids.

    Row hashes are summed rather than XORed so that pairs of duplicate rows do not cancel out.
    """
    content_columns = sorted(set(history.columns) - {ROW_ID, TABLE_VERSION})
    checksum = F.sum(row_hash(content_columns).cast("decimal(28, 0)"))
    return history.groupBy(TABLE_VERSION).agg(
        count("*").alias("row_count"),
        count_if(
            col(SPLIT) == "train" if SPLIT in content_columns else lit(True)
        ).alias("train_rows"),
        sha2(concat_ws(":", count("*"), checksum), 256).alias("digest"),
    )


def dataset_lineage(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each version's fingerprint, an ``is_latest`` flag and the number of runs trained on it."""
    run_counts_df = runs.groupBy(TABLE_VERSION).count()
    return (
        fingerprint_versions(history)
        .join(run_counts_df, TABLE_VERSION, "left")
        .select(
            TABLE_VERSION,
            "row_count",
            "train_rows",
            (col(TABLE_VERSION) == lit(latest_version(history))).alias("is_latest"),
            coalesce("count", lit(0)).alias("run_count"),
            "digest",
        )
    )


def diff_customers(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the customers that were added, removed or changed in any of ``columns``, listing the changed columns.

    Each side is deduplicated to the highest row id per customer. A union and a single aggregation avoid a join.
    """
    old_df, new_df = (
        null_non_finite(df)
        .filter(col(CUSTOMER_ID).isNotNull())
        .select(
            CUSTOMER_ID,
            col(ROW_ID).alias(f"{side}_row"),
            struct(*columns).alias("record"),
        )
        for side, df in (("old", old_df), ("new", new_df))
    )
    paired_df = (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(CUSTOMER_ID)
        .agg(
            max_by("record", "old_row").alias("old"),
            max_by("record", "new_row").alias("new"),
        )
    )
    changed_columns = [
        when(~col("old")[c].eqNullSafe(col("new")[c]), c) for c in columns
    ]
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return paired_df.filter(~col("old").eqNullSafe(col("new"))).select(
        CUSTOMER_ID,
        change_type.alias("change_type"),
        when(change_type == "changed", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )
