"""Classification metrics as expressions over ``churn`` and ``probability``, or over confusion matrix counts."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, greatest, lit, log, when

from churnmill.functions.labels import is_churner, is_predicted_churn, is_labelled
from churnmill.functions.numbers import ratio_or_zero

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")

# Clip likelihoods to this minimum so that one confident misprediction can't make the log loss infinite.
MIN_LIKELIHOOD = 1e-15


def has_valid_probability() -> Column:
    """Return true where the probability is in [0, 1]. NaN is invalid."""
    return col("probability").between(0.0, 1.0)


def is_evaluable() -> Column:
    """Return true where the row has both a valid label and a valid probability."""
    return is_labelled() & has_valid_probability()


def probability_bin(bins: int) -> Column:
    """Assign the probability to an equal-width, right-closed bin, aliased as ``bin_no``."""
    # Compare with the bin edges, because multiplying by the number of bins introduces rounding errors.
    return sum(
        (col("probability") > edge / bins).cast("int") for edge in range(1, bins)
    ).alias("bin_no")


def confusion_counts() -> list[Column]:
    """Return aggregate expressions that count tn, fp, fn and tp over evaluable rows."""
    actual = is_churner()
    predicted = is_predicted_churn()
    cells = (
        ~actual & ~predicted,
        ~actual & predicted,
        actual & ~predicted,
        actual & predicted,
    )
    evaluable = is_evaluable()
    return [
        count_if(evaluable & cell).alias(name)
        for name, cell in zip(CONFUSION_CELLS, cells)
    ]


def example_count() -> Column:
    """Return the total number of rows in the confusion matrix."""
    return (col("tn") + col("fp") + col("fn") + col("tp")).alias("example_count")


def f1_score() -> Column:
    """Compute the F1 score of the churn class from the confusion matrix counts."""
    numerator = 2 * col("tp")
    return ratio_or_zero(numerator, numerator + col("fp") + col("fn")).alias("f1_score")


def decision_scores() -> dict[str, Column]:
    """Compute accuracy and churn-class precision, recall and F1 from the confusion matrix counts."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    return {
        "accuracy_score": ratio_or_zero(tp + tn, example_count()),
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1_score": f1_score(),
    }


def confusion_rates() -> dict[str, Column]:
    """Normalize each confusion matrix count by the size of its true class."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    return {
        "tn_rate": ratio_or_zero(tn, tn + fp),
        "fp_rate": ratio_or_zero(fp, tn + fp),
        "fn_rate": ratio_or_zero(fn, fn + tp),
        "tp_rate": ratio_or_zero(tp, fn + tp),
    }


def true_class_probability(probability: str = "probability") -> Column:
    """Return the predicted probability of the true class."""
    return when(is_churner(), col(probability)).otherwise(1 - col(probability))


def negative_log_likelihood(likelihood: Column) -> Column:
    """Compute the clipped negative log-likelihood of the true class. Its mean is the log loss."""
    return 0.0 - log(greatest(likelihood, lit(MIN_LIKELIHOOD)))


@dataclass(frozen=True)
class ChurnCosts:
    """Dollar costs of a churned customer and of a retention discount."""

    churn: int = 2000
    discount: int = 500

    def dollar_value(self, tp: Column, fp: Column, fn: Column) -> Column:
        """Compute the in-house business value metric, which counts false negatives as a gain.

        Predicting no churn for everyone therefore scores best; use ``net_value`` to make decisions.
        """
        return (self.churn - self.discount) * tp - self.discount * fp + self.churn * fn

    def net_value(self, tp: Column, fp: Column, fn: Column) -> Column:
        """Compute ``dollar_value`` with false negatives counted as a loss."""
        return self.dollar_value(tp, fp, -fn)
