"""Production model monitoring based on logged scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bitwise_not,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
    trunc,
    when,
)

from churnmill.functions import metrics
from churnmill.functions.labels import CHURN, Target, is_predicted_churn, is_labelled
from churnmill.functions.numbers import finite_or_null
from churnmill.operators.asof import with_next_event
from churnmill.operators.keyed import (
    broadcast_if_small,
    latest_per_key,
    lookup_join,
    top_per_key,
)
from churnmill.operators.ordered import scan_groups, so_far
from churnmill.schema import CUSTOMER_ID, LABEL, NEGATIVE, POSITIVE
from churnmill.session import materialize

TARGET_COUNT = 100


def _customer_scores(scores: DataFrame, eval_set: str, target: Target) -> DataFrame:
    """Return the scores in ``eval_set`` that have a customer ID and a valid probability, regardless of label."""
    is_valid = (
        (col("eval_set") == eval_set)
        & col(CUSTOMER_ID).isNotNull()
        & metrics.has_valid_probability()
    )
    return target.as_probability(scores).filter(is_valid)


def _filter_scores_to_runs(scores: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Semi-join scores to the given runs early, to avoid processing rows that a later join would drop."""
    return scores.join(
        broadcast_if_small(runs_df.select("run_id").distinct()), "run_id", "left_semi"
    )


def retention_targets(
    champions: DataFrame,
    scores: DataFrame,
    count: int = TARGET_COUNT,
    target: Target = CHURN,
) -> DataFrame:
    """Return the top ``count`` predicted churners per model, ranked by the Champion's latest live score."""
    champions = materialize(champions)
    live_df = _customer_scores(scores, "live", target).select(
        "run_id", CUSTOMER_ID, "probability", "scored_at"
    )
    live_df = _filter_scores_to_runs(live_df, champions)
    latest_df = latest_per_key(
        live_df, ["run_id", CUSTOMER_ID], ["scored_at", "probability"]
    )
    order_by = [desc("probability"), asc(CUSTOMER_ID)]
    targets_df = top_per_key(
        latest_df.filter(is_predicted_churn()),
        ["run_id"],
        order_by,
        count,
        "target_rank",
    )
    return lookup_join(champions, targets_df, ["run_id"], "inner").select(
        "model_name", "target_rank", CUSTOMER_ID, "probability", "scored_at"
    )


def _order_pairs_by_size(pairs_df: DataFrame, scores: DataFrame) -> DataFrame:
    """Keep pairs where both runs have scores, adding ``smaller_run_id`` and ``larger_run_id`` by row count."""
    run_sizes_df = scores.groupBy("run_id").agg(struct(F.count("*"), "run_id"))
    with_sizes_df = pairs_df
    for size_col, run_id_col in zip(("one", "other"), pairs_df.columns):
        with_sizes_df = lookup_join(
            with_sizes_df,
            run_sizes_df.toDF(run_id_col, size_col),
            [run_id_col],
            "inner",
        )
    return with_sizes_df.select(
        *pairs_df.columns,
        least("one", "other")["run_id"].alias("smaller_run_id"),
        greatest("one", "other")["run_id"].alias("larger_run_id"),
    )


def challenger_disagreement(
    contests: DataFrame, scores: DataFrame, target: Target = CHURN
) -> DataFrame:
    """Compare each model's Challenger and Champion predictions on the test customers that both scored.

    Each distinct pair of runs is compared once, even if several models share it. The smaller run's
    customers are looked up in the larger run, so a large run is not replicated for every pair it is in.
    """
    run_id_cols = ["challenger_run_id", "champion_run_id"]
    contests = materialize(contests.select("model_name", *run_id_cols).dropna())
    runs_df = contests.select(explode(array(*run_id_cols)).alias("run_id"))
    test_scores_df = _filter_scores_to_runs(
        _customer_scores(scores, "test", target), runs_df
    )
    max_scores_df = materialize(
        test_scores_df.groupBy("run_id", CUSTOMER_ID).max("probability")
    )

    pairs_df = broadcast_if_small(
        _order_pairs_by_size(contests.select(*run_id_cols).distinct(), max_scores_df)
    )
    smaller_df, larger_df = (
        max_scores_df.toDF(f"{side}_run_id", CUSTOMER_ID, side)
        for side in ("smaller", "larger")
    )
    probe_df = lookup_join(smaller_df, pairs_df, ["smaller_run_id"], "inner")
    comparison_df = lookup_join(
        probe_df, larger_df, ["larger_run_id", CUSTOMER_ID], "inner"
    ).withColumns(
        {
            alias: when(
                col(run_id_col) == col("smaller_run_id"), col("smaller")
            ).otherwise(col("larger"))
            for alias, run_id_col in zip(("challenger", "champion"), run_id_cols)
        }
    )
    challenger_positive = is_predicted_churn("challenger")
    champion_positive = is_predicted_churn("champion")
    count_conditions = {
        "shared_customers": lit(True),
        "both_flag": challenger_positive & champion_positive,
        "only_challenger": challenger_positive & ~champion_positive,
        "only_champion": ~challenger_positive & champion_positive,
        "neither_flag": ~challenger_positive & ~champion_positive,
    }
    pair_stats_df = comparison_df.groupBy(*run_id_cols).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        avg(F.abs(col("challenger") - col("champion"))).alias("mean_abs_gap"),
    )
    return (
        lookup_join(contests, pair_stats_df, run_id_cols)
        .fillna(0, list(count_conditions))
        .drop(*run_id_cols)
    )


def live_score_audit(champion_intervals_df: DataFrame, scores: DataFrame) -> DataFrame:
    """Count each run's live scores inside and outside the intervals in which it was the Champion.

    Uses a sweep line instead of a range join: scores and interval boundaries are unioned into one timeline
    per run. A score is approved where the running count of open intervals is positive.
    """
    live_df = scores.filter(col("eval_set") == "live").select(
        "run_id",
        col("scored_at").alias("moment"),
        lit(1).alias("scored"),
        lit(0).alias("opened"),
    )
    boundaries_df = champion_intervals_df.unpivot(
        "run_id", ["valid_from", "valid_to"], "edge", "moment"
    ).dropna()
    deltas_df = boundaries_df.select(
        "run_id",
        "moment",
        lit(0).alias("scored"),
        when(col("edge") == "valid_from", 1).otherwise(-1).alias("opened"),
    )
    timeline_df = live_df.unionByName(deltas_df)
    per_timestamp_df = timeline_df.groupBy("run_id", "moment").agg(
        F.sum("scored").alias("scored"), F.sum("opened").alias("opened")
    )
    cumulative_df = scan_groups(
        per_timestamp_df,
        ["run_id"],
        [col("moment")],
        open_reigns=so_far(F.sum, "opened"),
    )
    is_approved = col("open_reigns") > 0
    return (
        cumulative_df.filter(col("scored") > 0)
        .groupBy("run_id")
        .agg(
            F.sum("scored").alias("live_rows"),
            F.sum(when(is_approved, col("scored")).otherwise(0)).alias("approved_rows"),
            F.sum(when(is_approved, 0).otherwise(col("scored"))).alias(
                "unapproved_rows"
            ),
            F.min(when(~is_approved, col("moment"))).alias("first_unapproved"),
            F.max(when(~is_approved, col("moment"))).alias("last_unapproved"),
        )
    )


def live_outcomes(scores: DataFrame, feed_df: DataFrame) -> DataFrame:
    """As-of join each live score to its customer's next labelled feed event and evaluate the prediction.

    A labelled event has a churn value of Yes or No; ties on time are broken by the highest ID. The ``outcome``
    is the score's own label if it has one, otherwise the event's. The ``verdict`` is tn, fp, fn or tp, or null
    if the outcome is unknown or the probability is not in [0, 1].
    """
    live_df = scores.filter(col("eval_set") == "live").select(
        "run_id",
        CUSTOMER_ID,
        "scored_at",
        when(metrics.has_valid_probability(), col("probability")).alias("probability"),
        when(is_labelled(), col(LABEL)).alias(LABEL),
    )
    labelled_events_df = feed_df.filter(is_labelled()).select(
        "event_id", "event_time", CUSTOMER_ID, LABEL
    )
    # Unlike negation, bitwise NOT reverses the order of all IDs without overflow.
    joined_df = with_next_event(
        live_df,
        labelled_events_df,
        [CUSTOMER_ID],
        "scored_at",
        "event_time",
        bitwise_not("event_id"),
    )
    outcome = coalesce(LABEL, f"next_event.{LABEL}")
    predicted_churn = is_predicted_churn()
    churned = outcome == POSITIVE
    retained = outcome == NEGATIVE
    confusion_cell = (
        when(retained & ~predicted_churn, "tn")
        .when(retained & predicted_churn, "fp")
        .when(churned & ~predicted_churn, "fn")
    )
    return joined_df.select(
        *live_df.drop(LABEL).columns,
        "next_event.event_id",
        col("next_event.event_time").alias("reported_at"),
        col(f"next_event.{LABEL}").alias("reported_churn"),
        outcome.alias("outcome"),
        confusion_cell.when(churned & predicted_churn, "tp").alias("verdict"),
    )


def weekly_live_metrics(scores: DataFrame, target: Target = CHURN) -> DataFrame:
    """Compute confusion counts and F1 of live scores per run and week (starting Monday). Supports streaming."""
    week_start = trunc(col("scored_at").cast("date"), "week").alias("week_start")
    non_evaluable_count = F.count("*") - count_if(metrics.is_evaluable())
    return (
        target.as_churn(scores)
        .filter(col("eval_set") == "live")
        .groupBy("run_id", week_start)
        .agg(*metrics.confusion_counts(), non_evaluable_count.alias("unjudged_count"))
        .withColumn("f1_score", metrics.f1_score())
    )


def revenue_at_risk(scored_df: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Compute the number of predicted churners and the expected loss of monthly charges per segment."""
    expected_loss = col("probability") * finite_or_null(col("monthly_charges"))
    return scored_df.groupBy(*segment_cols).agg(
        F.count("*").alias("row_count"),
        count_if(is_predicted_churn()).alias("predicted_churners"),
        avg("probability").alias("mean_probability"),
        coalesce(F.sum(expected_loss), lit(0.0)).alias("charges_at_risk"),
    )
