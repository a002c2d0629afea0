"""Evaluation metrics that need no sort: one pre-aggregated shuffle over ``churn`` and ``probability``.

Rows with an unknown label or a probability outside [0, 1] are skipped. Pass a ``target`` to
evaluate other columns and classes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, count_if, when

from churnmill.functions import metrics
from churnmill.functions.labels import CHURN, Target, is_churner
from churnmill.functions.metrics import CONFUSION_CELLS, ChurnCosts
from churnmill.operators.keyed import latest_per_key, lookup_join
from churnmill.schema import CUSTOMER_ID, ROW_ID

RUN_EVAL_SET_KEY = ("run_id", "eval_set")
CALIBRATION_BINS = 10


def judged(scores: DataFrame, *eval_sets: str) -> DataFrame:
    """Filter to scores with a known label and a valid probability, optionally in the given evaluation sets only."""
    if eval_sets:
        scores = scores.filter(col("eval_set").isin(*eval_sets))
    return scores.filter(metrics.is_evaluable())


def confusion_counts(
    scores: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute tn, fp, fn and tp per group, followed by any extra aggregates."""
    return judged(scores).groupBy(*keys).agg(*metrics.confusion_counts(), *extra_aggs)


def confusion_matrix(
    scores: DataFrame, keys: Sequence[str] = RUN_EVAL_SET_KEY, target: Target = CHURN
) -> DataFrame:
    """Compute the confusion counts and their rates, normalized by true class."""
    return confusion_counts(target.as_churn(scores), keys).withColumns(
        metrics.confusion_rates()
    )


def classification_metrics(
    scores: DataFrame, keys: Sequence[str] = RUN_EVAL_SET_KEY, target: Target = CHURN
) -> DataFrame:
    """Compute accuracy, along with precision, recall and F1 for the positive class."""
    counts_df = confusion_counts(target.as_churn(scores), keys)
    metric_cols = {
        "example_count": metrics.example_count(),
        **metrics.decision_scores(),
    }
    return counts_df.withColumns(metric_cols).drop(*CONFUSION_CELLS)


def mean_log_loss() -> Column:
    """Return the aggregate expression for ``log_loss``."""
    return avg(metrics.negative_log_likelihood(metrics.true_class_probability())).alias(
        "log_loss"
    )


def log_loss(
    scores: DataFrame, keys: Sequence[str] = RUN_EVAL_SET_KEY, target: Target = CHURN
) -> DataFrame:
    """Compute the mean negative log-likelihood and the number of clipped likelihoods."""
    return (
        judged(target.as_churn(scores))
        .groupBy(*keys)
        .agg(
            count("*").alias("example_count"),
            mean_log_loss(),
            count_if(metrics.true_class_probability() < metrics.MIN_LIKELIHOOD).alias(
                "clipped_count"
            ),
        )
    )


def calibration_curve(
    scores: DataFrame,
    keys: Sequence[str] = RUN_EVAL_SET_KEY,
    bins: int = CALIBRATION_BINS,
    target: Target = CHURN,
) -> DataFrame:
    """Compare the mean predicted probability with the observed churn rate in equal-width bins."""
    return (
        judged(target.as_churn(scores))
        .groupBy(*keys, metrics.probability_bin(bins))
        .agg(
            count("*").alias("row_count"),
            avg("probability").alias("mean_probability"),
            avg(is_churner().cast("double")).alias("churn_rate"),
        )
    )


def business_value(
    scores: DataFrame,
    keys: Sequence[str],
    costs: ChurnCosts = ChurnCosts(),
    target: Target = CHURN,
) -> DataFrame:
    """Compute the confusion counts with their ``dollar_value`` and ``net_value``."""
    count_cols = col("tp"), col("fp"), col("fn")
    value_cols = {
        "dollar_value": costs.dollar_value(*count_cols),
        "net_value": costs.net_value(*count_cols),
    }
    return confusion_counts(target.as_churn(scores), keys).withColumns(value_cols)


def metric_records(summary_df: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Unpivot metrics per run and evaluation set into the run log's long format, e.g. ``val_f1_score``.

    The validation set also produces ``loss``, its negated F1. Null metrics are dropped.
    """
    is_val = col("eval_set") == "val"
    metric_cols = [col(name).cast("double").alias(name) for name in metric_names]
    loss = when(is_val, 0.0 - col("f1_score")).alias("loss")
    unpivoted_df = summary_df.unpivot(
        list(RUN_EVAL_SET_KEY), [*metric_cols, loss], "short_name", "metric_value"
    )
    prefix = when(col("short_name") != "loss", col("eval_set"))
    return unpivoted_df.filter(col("metric_value").isNotNull()).select(
        "run_id",
        concat_ws("_", prefix, "short_name").alias("metric_name"),
        "eval_set",
        "short_name",
        "metric_value",
    )


def metrics_by_segment(
    scores: DataFrame,
    customers: DataFrame,
    segment: str,
    keys: Sequence[str] = ("run_id",),
    target: Target = CHURN,
) -> DataFrame:
    """Compute confusion counts and F1 by the ``segment`` column of each customer's latest record.

    Unmatched customers get a null segment. Scores are pre-aggregated per customer, so a skewed or
    null ID contributes only one row per group to the join.
    """
    valid_customers_df = customers.filter(col(CUSTOMER_ID).isNotNull()).select(
        CUSTOMER_ID, ROW_ID, segment
    )
    segments_df = latest_per_key(valid_customers_df, [CUSTOMER_ID], [ROW_ID]).drop(
        ROW_ID
    )
    customer_counts_df = confusion_counts(target.as_churn(scores), [*keys, CUSTOMER_ID])
    return (
        lookup_join(customer_counts_df, segments_df, [CUSTOMER_ID])
        .groupBy(*keys, segment)
        .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
        .withColumn("f1_score", metrics.f1_score())
    )
