"""Detect feature drift, score drift and categories not seen during training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    size,
    try_divide,
    when,
)

from churnmill.functions.labels import CHURN, Target, is_predicted_churn
from churnmill.functions.metrics import has_valid_probability, probability_bin
from churnmill.operators.distributions import cut_points
from churnmill.operators.feed import deduplicate_events
from churnmill.operators.keyed import broadcast_if_small, lookup_join
from churnmill.operators.ordered import before, scan_groups
from churnmill.operators.profile import unpivot_by_type
from churnmill.schema import TABLE_VERSION
from churnmill.session import materialize

DRIFT_BUCKETS = 10
# Additive smoothing for bucket counts, so the log ratio stays finite when a bucket is empty in one version.
_SMOOTHING = 0.5


def feature_drift(
    history: DataFrame, columns: Sequence[str], numeric_columns: Sequence[str]
) -> DataFrame:
    """Compute each column's population stability index (PSI) between consecutive table versions.

    Categorical columns are bucketed by value, and ``numeric_columns`` by the older version's deciles.
    The table is scanned once and aggregated into counts per version, column and value.
    """
    value_counts = materialize(
        unpivot_by_type(history, columns, numeric_columns, [TABLE_VERSION])
        .groupBy(TABLE_VERSION, "column_name", "category", "amount")
        .agg(count("*").alias("weight"))
    )
    numeric_counts = value_counts.filter(col("amount").isNotNull())
    deciles = cut_points(numeric_counts, [TABLE_VERSION, "column_name"], DRIFT_BUCKETS)
    deciles = broadcast_if_small(
        deciles.withColumnRenamed(TABLE_VERSION, "old_version")
    )
    version_pairs = broadcast_if_small(_consecutive_version_pairs(value_counts))

    paired_counts = lookup_join(
        value_counts.withColumnRenamed(TABLE_VERSION, "side"),
        version_pairs,
        ["side"],
        "inner",
    )
    with_deciles = lookup_join(paired_counts, deciles, ["old_version", "column_name"])
    cuts_below = size(F.filter("cuts", lambda cut: cut < col("amount")))
    decile = when(col("amount").isNotNull(), greatest(cuts_below, lit(0)))
    keys = [TABLE_VERSION, "column_name", "old_version"]
    is_new_version = col("side") == col(TABLE_VERSION)
    bucket_counts = with_deciles.groupBy(*keys, "category", decile).agg(
        F.sum(when(is_new_version, col("weight")).otherwise(0)).alias("new"),
        F.sum(when(is_new_version, 0).otherwise(col("weight"))).alias("old"),
    )
    return bucket_counts.groupBy(*keys).agg(
        count("*").alias("bucket_count"), _population_stability_index()
    )


def _population_stability_index() -> Column:
    """Build the ``psi`` aggregate over buckets with ``new`` and ``old`` row counts.

    The differences in bucket proportions sum to 0, so the two totals cancel out of the log term and
    the index can be computed in a single pass.
    """
    new_count = col("new") + _SMOOTHING
    old_count = col("old") + _SMOOTHING
    log_ratio = log(new_count / old_count)
    psi = F.sum(new_count * log_ratio) / F.sum(new_count) - F.sum(
        old_count * log_ratio
    ) / F.sum(old_count)
    return greatest(psi, lit(0.0)).alias("psi")


def _consecutive_version_pairs(value_counts: DataFrame) -> DataFrame:
    """Return two rows per pair of consecutive versions, with ``side`` set to each of the two versions."""
    versions = value_counts.select(TABLE_VERSION).distinct()
    with_previous = scan_groups(
        versions, [], [col(TABLE_VERSION)], old_version=before(F.max, TABLE_VERSION)
    )
    pairs = with_previous.filter(col("old_version").isNotNull())
    return pairs.withColumn("side", explode(array(TABLE_VERSION, "old_version")))


def score_drift(scores: DataFrame, target: Target = CHURN) -> DataFrame:
    """Compute the PSI between live and validation scores for each run that has both.

    This needs no labels, so it can detect drift long before actual churn outcomes are available.
    """
    is_live = col("eval_set") == "live"
    bucket_counts = (
        target.as_probability(scores)
        .filter(col("eval_set").isin("val", "live") & has_valid_probability())
        .groupBy("run_id", probability_bin(DRIFT_BUCKETS))
        .agg(
            count_if(~is_live).alias("old"),
            count_if(is_live).alias("new"),
            count_if(~is_live & is_predicted_churn()).alias("old_flagged"),
            count_if(is_live & is_predicted_churn()).alias("new_flagged"),
        )
    )
    drift = bucket_counts.groupBy("run_id").agg(
        F.sum("old").alias("val_rows"),
        F.sum("new").alias("live_rows"),
        try_divide(F.sum("old_flagged"), F.sum("old")).alias("val_flagged_share"),
        try_divide(F.sum("new_flagged"), F.sum("new")).alias("live_flagged_share"),
        _population_stability_index(),
    )
    return drift.filter((col("val_rows") > 0) & (col("live_rows") > 0))


def unseen_categories(
    feed: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return feed categories absent from the training data, with event counts and first and last seen times."""
    events = deduplicate_events(feed.select("event_id", "event_time", *columns))
    feed_categories = (
        events.unpivot("event_time", list(columns), "column_name", "category")
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(
            count("*").alias("event_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    train_categories = train_df.unpivot(
        [], list(columns), "column_name", "category"
    ).distinct()
    return feed_categories.join(
        train_categories, ["column_name", "category"], "left_anti"
    )
