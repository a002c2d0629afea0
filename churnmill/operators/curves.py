"""Ranking metrics: ROC, precision-recall and lift curves, areas under curves and threshold selection.

The exact metrics derive from ``threshold_sweep``, which aggregates tied scores and computes cumulative
counts with ``scan_groups``, so they scale even when the score log is heavily skewed towards one run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    inline,
    lit,
    percentile_approx,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from churnmill.functions import metrics
from churnmill.functions.labels import CHURN, Target, is_churner, is_predicted_churn
from churnmill.functions.metrics import CONFUSION_CELLS, ChurnCosts
from churnmill.operators.evaluation import RUN_EVAL_SET_KEY, judged
from churnmill.operators.keyed import broadcast_if_small, lookup_join
from churnmill.operators.ordered import overall, position, scan_groups, so_far
from churnmill.session import materialize

SUMMARY_METRICS = (
    "accuracy_score",
    "precision_score",
    "recall_score",
    "f1_score",
    "roc_auc",
    "average_precision",
    "log_loss",
)

AUC_TOLERANCE = 0.005
_AUC_BINS = 2048

COMPACT_CURVE_STEPS = 20
_CHURNER_QUANTILES = 100
_CURVE_SKETCH_ACCURACY = 1000


def threshold_sweep(
    scores: DataFrame, keys: Sequence[str] = RUN_EVAL_SET_KEY, target: Target = CHURN
) -> DataFrame:
    """Return one row per group and distinct probability (``threshold``), numbered in descending order.

    ``yes`` and ``no`` are the class counts at the threshold, ``flagged_yes`` and ``flagged_no`` the
    cumulative counts at or above it, and ``positives`` and ``negatives`` the group totals.
    """
    valid_scores = judged(target.as_churn(scores))
    threshold_counts = valid_scores.groupBy(
        *keys, col("probability").alias("threshold")
    ).agg(*_class_count_aggregates())
    return scan_groups(
        threshold_counts,
        keys,
        [-col("threshold")],
        point_no=position(),
        flagged_yes=so_far(F.sum, "yes"),
        flagged_no=so_far(F.sum, "no"),
        positives=overall(F.sum, "yes"),
        negatives=overall(F.sum, "no"),
    )


def _class_count_aggregates() -> list[Column]:
    return [count_if(is_churner()).alias("yes"), count_if(~is_churner()).alias("no")]


def _predicted_positives() -> Column:
    return col("flagged_yes") + col("flagged_no")


def _precision() -> Column:
    return col("flagged_yes") / _predicted_positives()


def _curve_with_origin(
    sweep: DataFrame, keys: Sequence[str], **axes: tuple[Column, float]
) -> DataFrame:
    """Return a curve's points plus a point 0 with a null threshold. Each axis is (value, value at point 0)."""
    point = struct(
        "point_no",
        "threshold",
        *(value.alias(name) for name, (value, _) in axes.items()),
    )
    origin = struct(
        lit(0).cast("bigint").alias("point_no"),
        lit(None).cast("double").alias("threshold"),
        *(lit(start).alias(name) for name, (_, start) in axes.items()),
    )
    points = when(col("point_no") == 1, array(origin, point)).otherwise(array(point))
    return sweep.select(*keys, inline(points))


def roc_curve(sweep: DataFrame, keys: Sequence[str] = RUN_EVAL_SET_KEY) -> DataFrame:
    """Compute false and true positive rates at each threshold, for groups that contain both classes."""
    return _curve_with_origin(
        sweep.filter((col("positives") > 0) & (col("negatives") > 0)),
        keys,
        fpr=(col("flagged_no") / col("negatives"), 0.0),
        tpr=(col("flagged_yes") / col("positives"), 0.0),
    )


def pr_curve(sweep: DataFrame, keys: Sequence[str] = RUN_EVAL_SET_KEY) -> DataFrame:
    """Compute precision and recall at each threshold, for groups with at least one positive."""
    return _curve_with_origin(
        sweep.filter(col("positives") > 0),
        keys,
        precision_score=(_precision(), 1.0),
        recall_score=(col("flagged_yes") / col("positives"), 0.0),
    )


def lift_curve(sweep: DataFrame, keys: Sequence[str] = RUN_EVAL_SET_KEY) -> DataFrame:
    """Compute the fraction of rows flagged at each threshold and their lift over the group's churn rate."""
    group_size = col("positives") + col("negatives")
    return sweep.filter(col("positives") > 0).select(
        *keys,
        "point_no",
        "threshold",
        (_predicted_positives() / group_size).alias("flagged_share"),
        (_precision() / (col("positives") / group_size)).alias("lift"),
    )


def _pair_fraction(pair_count: Column) -> Column:
    return try_divide(F.sum(pair_count), F.sum("yes").cast("double") * F.sum("no"))


def _roc_auc() -> Column:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    return _pair_fraction(col("no") * (col("flagged_yes") - col("yes") / 2)).alias(
        "roc_auc"
    )


def _class_size_aggregates() -> list[Column]:
    return [F.sum("yes").alias("positives"), F.sum("no").alias("negatives")]


def summarize_metrics(
    sweep: DataFrame, keys: Sequence[str] = RUN_EVAL_SET_KEY
) -> DataFrame:
    """Compute class sizes, confusion matrix counts, ``example_count`` and all ``SUMMARY_METRICS`` per group.

    Select only the columns you need; the optimizer prunes the unused aggregates.
    """
    positives = col("yes")
    negatives = col("no")
    threshold = col("threshold")
    predicted = is_predicted_churn("threshold").cast("int")
    cells = (
        negatives * (1 - predicted),
        negatives * predicted,
        positives * (1 - predicted),
        positives * predicted,
    )
    loss = positives * metrics.negative_log_likelihood(
        threshold
    ) + negatives * metrics.negative_log_likelihood(1 - threshold)
    summary = sweep.groupBy(*keys).agg(
        *_class_size_aggregates(),
        *(F.sum(cell).alias(name) for name, cell in zip(CONFUSION_CELLS, cells)),
        _roc_auc(),
        try_divide(F.sum(positives * _precision()), F.sum(positives)).alias(
            "average_precision"
        ),
        (F.sum(loss) / F.sum(positives + negatives)).alias("log_loss"),
    )
    return summary.withColumns(
        {"example_count": metrics.example_count(), **metrics.decision_scores()}
    )


def best_thresholds(
    scores: DataFrame, costs: ChurnCosts = ChurnCosts(), target: Target = CHURN
) -> DataFrame:
    """Select each run's threshold with the highest validation net value, and report its test net value.

    A null threshold means that flagging no rows is best, and ties go to the threshold that flags the
    fewest rows. Test rows do not affect the selection; they are included in the sweep so that their
    counts at the selected threshold are computed in the same pass.
    """
    valid_scores = judged(target.as_churn(scores), "val", "test")
    count_conditions = {
        f"{eval_set}_{name}": (col("eval_set") == eval_set) & in_class
        for eval_set in ("val", "test")
        for name, in_class in (("yes", is_churner()), ("no", ~is_churner()))
    }
    threshold_counts = valid_scores.groupBy(
        "run_id", col("probability").alias("threshold")
    ).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )

    def marginal_gain(eval_set: str) -> Column:
        """Return the net value gained by flagging the rows at a threshold, relative to flagging none."""
        positives = col(f"{eval_set}_yes")
        negatives = col(f"{eval_set}_no")
        return costs.net_value(tp=positives, fp=negatives, fn=-positives)

    def baseline_value(eval_set: str) -> Column:
        return costs.net_value(tp=lit(0), fp=lit(0), fn=F.sum(f"{eval_set}_yes"))

    val_count, test_count = (
        col(f"{name}_yes") + col(f"{name}_no") for name in ("val", "test")
    )
    sweep = scan_groups(
        threshold_counts,
        ["run_id"],
        [-col("threshold")],
        val_gain=so_far(F.sum, marginal_gain("val")),
        test_gain=so_far(F.sum, marginal_gain("test")),
        val_flagged=so_far(F.sum, val_count),
    )
    candidate = struct("val_gain", "threshold", "val_flagged", "test_gain")
    best = F.max(when((val_count > 0) & (col("val_gain") > 0), candidate))
    default_gain = F.sum(
        when(is_predicted_churn("threshold"), marginal_gain("test")).otherwise(0)
    )

    def net_value_on_test(test_gain: Column) -> Column:
        return when(
            F.sum(test_count) > 0, baseline_value("test") + coalesce(test_gain, lit(0))
        )

    best_per_run = sweep.groupBy("run_id").agg(
        best["threshold"].alias("threshold"),
        coalesce(best["val_flagged"], lit(0)).alias("val_flagged"),
        (baseline_value("val") + coalesce(best["val_gain"], lit(0))).alias("val_value"),
        net_value_on_test(best["test_gain"]).alias("test_value"),
        net_value_on_test(default_gain).alias("default_test_value"),
        F.sum(val_count).alias("val_rows"),
    )
    return best_per_run.filter(col("val_rows") > 0).drop("val_rows")


def approx_roc_auc(
    scores: DataFrame,
    keys: Sequence[str] = RUN_EVAL_SET_KEY,
    tolerance: float = AUC_TOLERANCE,
    target: Target = CHURN,
) -> DataFrame:
    """Estimate ROC AUC to within ``tolerance`` from a fixed-size histogram per group.

    Positive-negative pairs in the same bin count as ties, so the error is at most half the fraction of
    such pairs. Groups whose scores are so concentrated that this bound exceeds the tolerance fall back
    to the exact computation.
    """
    valid_scores = judged(target.as_churn(scores))
    histogram = valid_scores.groupBy(
        *keys, floor(col("probability") * _AUC_BINS).alias("bin")
    ).agg(
        *_class_count_aggregates(),
        (F.min("probability") < F.max("probability")).alias("is_mixed"),
    )
    descending_window = Window.partitionBy(*keys).orderBy(desc("bin"))
    error_bound = _pair_fraction(when(col("is_mixed"), col("yes") / 2 * col("no")))
    estimates = materialize(
        histogram.withColumn("flagged_yes", F.sum("yes").over(descending_window))
        .groupBy(*keys)
        .agg(
            *_class_size_aggregates(),
            _roc_auc(),
            coalesce(error_bound < tolerance, lit(True)).alias("is_close"),
        )
    )
    within_tolerance = estimates.filter("is_close").drop("is_close")
    fallback_keys = estimates.filter(~col("is_close")).select(*keys)
    if fallback_keys.isEmpty():
        return within_tolerance
    fallback_scores = lookup_join(
        valid_scores, broadcast_if_small(fallback_keys), keys, "left_semi"
    )
    return within_tolerance.unionByName(
        summarize_metrics(threshold_sweep(fallback_scores, keys), keys).select(
            within_tolerance.columns
        )
    )


def approx_roc_curve(
    scores: DataFrame,
    keys: Sequence[str] = RUN_EVAL_SET_KEY,
    steps: int = COMPACT_CURVE_STEPS,
    target: Target = CHURN,
) -> DataFrame:
    """Estimate the true positive rate at evenly spaced false positive rates, both to within 0.01.

    Only one quantile sketch per class is shuffled. The negative class's sketch gives the threshold at
    each false positive rate, and the positive class's sketch gives the fraction of positives above it.
    """

    def approx_class_quantiles(in_class: Column, fractions: list[float]) -> Column:
        probability = when(in_class, col("probability"))
        return percentile_approx(probability, fractions, _CURVE_SKETCH_ACCURACY)

    midpoints = [
        (index + 0.5) / _CHURNER_QUANTILES for index in range(_CHURNER_QUANTILES)
    ]
    sketches = (
        judged(target.as_churn(scores))
        .groupBy(*keys)
        .agg(
            approx_class_quantiles(
                ~is_churner(), [(steps - step) / steps for step in range(steps + 1)]
            ).alias("bars"),
            approx_class_quantiles(is_churner(), midpoints).alias("churners"),
        )
    )
    quantiles_above = size(F.filter("churners", lambda score: score > col("bar")))
    return (
        sketches.filter(col("churners").isNotNull())
        .select(*keys, "churners", posexplode("bars").alias("point_no", "bar"))
        .select(
            *keys,
            "point_no",
            (col("point_no") / steps).alias("fpr"),
            when(col("point_no") == steps, 1.0)
            .otherwise(quantiles_above / _CHURNER_QUANTILES)
            .alias("tpr"),
        )
    )
