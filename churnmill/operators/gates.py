"""Rules for registering runs as model versions and promoting Challengers to Champions.

Each rule is evaluated for all models at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    struct,
    when,
)

from churnmill.functions.metrics import ChurnCosts
from churnmill.operators.aliases import VERSION_KEY, pair_challengers_with_champions
from churnmill.operators.evaluation import business_value
from churnmill.operators.keyed import lookup_join
from churnmill.operators.ordered import scan_groups, so_far
from churnmill.operators.runs import validation_f1
from churnmill.schema import CHALLENGER

# A description must be longer than this many code points.
MIN_DESCRIPTION_LENGTH = 20
F1_TAG_DECIMALS = 4

_SIDES = ("challenger", "champion")


def next_versions(selected_runs_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Build each model's next version, with a description and F1 tag, from its selected run and ``val_f1``."""
    max_versions_df = versions_df.groupBy("model_name").agg(
        F.max("model_version").alias("highest")
    )
    f1_tag = bround("val_f1", F1_TAG_DECIMALS)
    description = format_string(
        "Reaches a validation F1 of %.2f%% in training run %d.", 100 * f1_tag, "run_id"
    )
    return selected_runs_df.join(max_versions_df, "model_name", "left").select(
        "model_name",
        (coalesce("highest", lit(0)) + 1).alias("model_version"),
        "experiment_id",
        "run_id",
        "val_f1",
        f1_tag.alias("f1_tag"),
        description.alias("description"),
        lit(CHALLENGER).alias("model_alias"),
    )


def has_valid_description(
    description_col: str, min_length: int = MIN_DESCRIPTION_LENGTH
) -> Column:
    """Check whether the untrimmed description is longer than ``min_length``. Never returns null."""
    return coalesce(F.length(description_col) > min_length, lit(False))


def description_gate(
    versions_df: DataFrame, min_length: int = MIN_DESCRIPTION_LENGTH
) -> DataFrame:
    """Check whether each version's description qualifies for promotion, and report the reason for any failure."""
    length = F.length("description")
    passed = has_valid_description("description", min_length)
    return versions_df.select(
        *VERSION_KEY,
        length.alias("description_length"),
        passed.alias("has_description"),
        when(passed, "ok")
        .when(length > 0, "too_short")
        .otherwise("absent")
        .alias("gate_result"),
    )


def _join_metric_for_both_aliases(
    pairs_df: DataFrame, metric_df: DataFrame, metric_name: str
) -> DataFrame:
    """Join a per-run metric twice, as ``challenger_<metric_name>`` and ``champion_<metric_name>``."""
    for alias in _SIDES:
        renamed_df = metric_df.toDF(f"{alias}_run_id", f"{alias}_{metric_name}")
        pairs_df = lookup_join(pairs_df, renamed_df, [f"{alias}_run_id"])
    return pairs_df


def metric_gate(
    events_df: DataFrame, versions_df: DataFrame, run_metrics_df: DataFrame
) -> DataFrame:
    """Return Challenger/Champion pairs with both F1 scores, a ``gate_result`` and ``metric_f1_passed``.

    A Challenger passes if its F1 is at least the Champion's or there is no Champion. A missing F1 for
    either fails the gate: a production model should not be replaced without a baseline to compare against.
    """
    challenger_f1 = col("challenger_f1")
    champion_f1 = col("champion_f1")
    gate_result = (
        when(challenger_f1.isNull(), "challenger_unscored")
        .when(isnull("champion_version"), "no_champion")
        .when(champion_f1.isNull(), "champion_unscored")
        .when(challenger_f1 > champion_f1, "better")
        .when(challenger_f1 == champion_f1, "equal")
        .otherwise("worse")
    )
    return (
        _join_metric_for_both_aliases(
            pair_challengers_with_champions(events_df, versions_df),
            validation_f1(run_metrics_df),
            "f1",
        )
        .withColumn("gate_result", gate_result)
        .withColumn(
            "metric_f1_passed",
            col("gate_result").isin("no_champion", "better", "equal"),
        )
    )


def promotion_decisions(
    events_df: DataFrame,
    versions_df: DataFrame,
    run_metrics_df: DataFrame,
    test_scores_df: DataFrame,
    costs: ChurnCosts = ChurnCosts(),
) -> DataFrame:
    """Return both gate results and the promotion decision per Challenger. Dollar values are informational only."""
    dollar_values_df = business_value(test_scores_df, ["run_id"], costs).select(
        "run_id", "dollar_value"
    )
    gate_results_df = _join_metric_for_both_aliases(
        metric_gate(events_df, versions_df, run_metrics_df), dollar_values_df, "value"
    )
    has_description = has_valid_description("challenger_description")
    is_promoted = has_description & col("metric_f1_passed")
    return gate_results_df.select(
        "model_name",
        "challenger_version",
        "champion_version",
        has_description.alias("has_description"),
        "metric_f1_passed",
        is_promoted.alias("promoted"),
        when(is_promoted, col("challenger_version"))
        .otherwise(col("champion_version"))
        .alias("new_champion_version"),
        *(
            coalesce(f"{alias}_value", lit(0)).alias(f"{alias}_value")
            for alias in _SIDES
        ),
        "challenger_f1",
        "champion_f1",
        "gate_result",
    )


def replay_promotions(versions_df: DataFrame, run_metrics_df: DataFrame) -> DataFrame:
    """Replay both gates over the version history and return the resulting Champion after each version.

    The rule is sequential but needs no loop: the Champion is the running maximum of (F1, version) over
    the versions that have a valid description and an F1 score.
    """
    checked_df = versions_df.select(
        *VERSION_KEY, "run_id", has_valid_description("description").alias("described")
    )
    with_f1_df = lookup_join(checked_df, validation_f1(run_metrics_df), ["run_id"])
    is_eligible = col("described") & col("val_f1").isNotNull()
    replayed_df = scan_groups(
        with_f1_df,
        ["model_name"],
        [col("model_version")],
        champion=so_far(F.max, when(is_eligible, struct("val_f1", "model_version"))),
    )
    return replayed_df.select(
        *VERSION_KEY,
        "val_f1",
        col("champion.model_version")
        .eqNullSafe(col("model_version"))
        .alias("promoted"),
        col("champion.model_version").alias("champion_after"),
        col("champion.val_f1").alias("champion_f1"),
    )
