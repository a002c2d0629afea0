"""Model diagnostics that compare predictions from several models on the same labelled rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, sqrt

from churnmill.functions.labels import is_churner, is_predicted_churn, is_labelled
from churnmill.functions.metrics import true_class_probability, negative_log_likelihood
from churnmill.functions.numbers import ratio_or_zero
from churnmill.models.ensemble import TreeModel
from churnmill.models.scoring import predict_probabilities
from churnmill.schema import LABEL

# Two-sided critical value of the standard normal distribution at the 5% significance level.
CRITICAL_Z_SCORE = 1.96


def _score_with_models(df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Return each labelled row's label and one probability column per model: ``model_0``, ``model_1``, etc."""
    labelled_df = df.filter(is_labelled())
    return labelled_df.select(
        LABEL, predict_probabilities(labelled_df, models).alias("scores")
    ).select(LABEL, "scores.*")


def ablation_importance(
    df: DataFrame, model: TreeModel, inputs: Sequence[str]
) -> DataFrame:
    """Compute the log loss increase and number of changed predictions when each input is treated as missing."""
    scored_df = _score_with_models(df, [model, *map(model.without, inputs)])
    ablated_cols = [
        col(column).alias(name) for column, name in zip(scored_df.columns[2:], inputs)
    ]
    baseline_loss = negative_log_likelihood(true_class_probability("model_0"))
    ablated_loss = negative_log_likelihood(true_class_probability("probability"))
    return (
        scored_df.unpivot([LABEL, "model_0"], ablated_cols, "input_name", "probability")
        .groupBy("input_name")
        .agg(
            count("*").alias("example_count"),
            avg(ablated_loss).alias("log_loss"),
            avg(ablated_loss - baseline_loss).alias("log_loss_increase"),
            count_if(is_predicted_churn() != is_predicted_churn("model_0")).alias(
                "changed_decisions"
            ),
        )
    )


def mcnemar_test(
    df: DataFrame, challenger: TreeModel, champion: TreeModel
) -> DataFrame:
    """Compare two models on the same rows with McNemar's test, returning the contingency counts and significance.

    ``z_score`` is positive if the challenger is more accurate.
    """
    challenger_correct, champion_correct = (
        is_predicted_churn(column) == is_churner() for column in ("model_0", "model_1")
    )
    counts_df = _score_with_models(df, [challenger, champion]).agg(
        count_if(challenger_correct & champion_correct).alias("both_right"),
        count_if(challenger_correct & ~champion_correct).alias("only_challenger_right"),
        count_if(~challenger_correct & champion_correct).alias("only_champion_right"),
        count_if(~challenger_correct & ~champion_correct).alias("both_wrong"),
    )
    wins = col("only_challenger_right")
    losses = col("only_champion_right")
    z_score = ratio_or_zero(wins - losses, sqrt(wins + losses))
    return counts_df.withColumns(
        {"z_score": z_score, "is_significant": F.abs(z_score) > CRITICAL_Z_SCORE}
    )
