"""Deterministic random splits. Rows are assigned by hashing their key, so they are never shuffled."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    shiftright,
    try_divide,
    when,
)

from churnmill.functions.labels import is_churner, is_labelled
from churnmill.functions.values import seeded_hash, seeded_uniform
from churnmill.operators.keyed import lookup_join
from churnmill.schema import CUSTOMER_ID, FOLD, ROW_ID, SEED, SPLIT, TABLE_VERSION
from churnmill.session import run_concurrently

TRAIN_SHARE = 0.8
HOLDOUT_SHARE = Fraction(1, 5)

# Each pass of the cutoff search narrows the hash range by this many bits.
_BITS_PER_PASS = 12


def assign_split(
    rows: DataFrame,
    key: Sequence[str] = (ROW_ID,),
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: train with probability ``train_share``, otherwise test. Equal keys get the same split."""
    is_train = seeded_uniform(key, seed, "split") < train_share
    return rows.withColumn(SPLIT, when(is_train, "train").otherwise("test"))


def assign_holdout(
    rows: DataFrame,
    key: Sequence[str] = (ROW_ID,),
    share: Fraction = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``eval_set``: val for exactly ``share`` of the rows, rounded up, and training for the rest.

    The rows with the lowest key hashes are held out. The count is exact if ``key`` is unique.
    """
    key_hash = seeded_hash(key, seed, "holdout")
    is_val = (
        key_hash <= _find_quantile_cutoff(rows, key_hash, share)
        if share
        else lit(False)
    )
    return rows.withColumn("eval_set", when(is_val, "val").otherwise("training"))


def assign_folds(
    rows: DataFrame, num_folds: int, key: Sequence[str] = (ROW_ID,), seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold_no``. If ``key`` is unique, fold sizes differ by at most one, with larger folds first."""
    key_hash = seeded_hash(key, seed, "folds")
    row_count = rows.count()
    fold_ends = [
        fold * (row_count // num_folds) + min(fold, row_count % num_folds)
        for fold in range(1, num_folds)
    ]
    tasks = [
        partial(_find_quantile_cutoff, rows, key_hash, Fraction(end, row_count or 1))
        for end in fold_ends
    ]
    cutoffs = run_concurrently(rows.sparkSession, tasks)
    return rows.withColumn(
        FOLD, sum(((key_hash > cutoff).cast("int") for cutoff in cutoffs), lit(1))
    )


def _find_quantile_cutoff(rows: DataFrame, draw: Column, share: Fraction) -> int:
    """Return the value of the hash ``draw`` at rank ceil(share * n), using histogram refinement to avoid a sort."""
    hashes_df = rows.select(draw.alias("draw"))
    rank, shift = None, 64
    while True:
        shift = max(shift - _BITS_PER_PASS, 0)
        histogram = sorted(
            hashes_df.groupBy(shiftright("draw", shift))
            .agg(F.min("draw"), F.max("draw"), F.count("*"))
            .collect()
        )
        if not histogram:
            return 0
        if rank is None:
            rank = math.ceil(share * sum(count for *_, count in histogram))
        for _, bucket_min, bucket_max, count in histogram:
            if rank <= count:
                break
            rank -= count
        if rank == 1:
            return bucket_min
        if rank == count or bucket_min == bucket_max:
            return bucket_max
        hashes_df = hashes_df.filter(col("draw").between(bucket_min, bucket_max))


def split_balance(history: DataFrame) -> DataFrame:
    """Return the row count, share of the version's rows and churn rate per table version and split."""
    split_counts_df = history.groupBy(TABLE_VERSION, SPLIT).agg(
        F.count("*").alias("row_count"),
        count_if(is_labelled()).alias("labelled_count"),
        count_if(is_churner()).alias("churners"),
    )
    totals_df = history.groupBy(TABLE_VERSION).agg(F.count("*").alias("version_rows"))
    return lookup_join(split_counts_df, totals_df, [TABLE_VERSION]).select(
        TABLE_VERSION,
        SPLIT,
        "row_count",
        (col("row_count") / col("version_rows")).alias("row_share"),
        "labelled_count",
        try_divide("churners", "labelled_count").alias("churn_rate"),
    )


def split_leakage(history: DataFrame, current_df: DataFrame) -> DataFrame:
    """Count the test customers in ``current_df`` that appear in each table version's train split."""
    test_df = current_df.filter((col(SPLIT) == "test") & col(CUSTOMER_ID).isNotNull())
    test_df = test_df.select(CUSTOMER_ID).distinct()
    train_df = (
        history.filter(col(SPLIT) == "train")
        .select(TABLE_VERSION, CUSTOMER_ID)
        .distinct()
    )
    leak_counts_df = (
        train_df.join(test_df, CUSTOMER_ID, "left_semi").groupBy(TABLE_VERSION).count()
    )
    versions_df = history.select(TABLE_VERSION).distinct()
    return (
        versions_df.join(leak_counts_df, TABLE_VERSION, "left")
        .select(
            TABLE_VERSION,
            test_df.agg(F.count("*")).scalar().alias("test_customers"),
            coalesce("count", lit(0)).alias("leaked_customers"),
        )
        .withColumn("leaked_share", try_divide("leaked_customers", "test_customers"))
    )
