"""Label encoding, label validation and conversion of probabilities to predicted classes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from churnmill.schema import LABEL, NEGATIVE, POSITIVE

DECISION_THRESHOLD = 0.5


@dataclass(frozen=True)
class Target:
    """A binary classification target: the label column, its two classes and the score column.

    The score is the probability of the positive class. Labels are cast to string for comparison.
    """

    label: str = LABEL
    positive: str = POSITIVE
    negative: str = NEGATIVE
    score: str = "probability"

    def is_labelled(self) -> Column:
        """Return true where the label exactly matches one of the two classes."""
        return col(self.label).cast("string").isin(self.positive, self.negative)

    def is_positive(self) -> Column:
        return col(self.label).cast("string") == self.positive

    def predicted(self) -> Column:
        """Return the predicted class by applying the decision threshold to the score."""
        return when(is_predicted_churn(self.score), self.positive).when(
            ~is_predicted_churn(self.score), self.negative
        )

    def as_probability(self, scores: DataFrame) -> DataFrame:
        """Copy the score column to ``probability``. The label column is not required."""
        return (
            scores
            if self.score == CHURN.score
            else scores.withColumn(CHURN.score, col(self.score))
        )

    def as_churn(self, scores: DataFrame) -> DataFrame:
        """Add the Yes/No label and ``probability`` columns expected by the metrics and the score log."""
        if self == CHURN:
            return scores
        churn_label = when(self.is_positive(), POSITIVE).when(
            self.is_labelled(), NEGATIVE
        )
        return scores.withColumns({LABEL: churn_label, "probability": col(self.score)})


CHURN = Target()


def is_labelled() -> Column:
    """Return true where the churn label is exactly Yes or No."""
    return CHURN.is_labelled()


def is_churner() -> Column:
    """Return true where the churn label is exactly Yes."""
    return CHURN.is_positive()


def encode_label(label: Column) -> Column:
    """Encode Yes as 1, No as 0 and anything else as null."""
    return when(label == POSITIVE, 1).when(label == NEGATIVE, 0)


def decode_label(encoded: Column) -> Column:
    """Decode 1 as Yes and 0 as No, reversing ``encode_label``."""
    return when(encoded == 1, POSITIVE).when(encoded == 0, NEGATIVE)


def label_status(label: Column) -> Column:
    """Classify the label as ``ok`` (usable for training), ``missing`` or ``invalid``."""
    return (
        when(label.isNull(), "missing")
        .when(label.isin(POSITIVE, NEGATIVE), "ok")
        .otherwise("invalid")
    )


def is_predicted_churn(probability: str = "probability") -> Column:
    """Return true where the customer is predicted to churn. A probability of exactly 0.5 is negative."""
    return col(probability) > DECISION_THRESHOLD


def predicted_label() -> Column:
    """Return the Yes/No prediction for the ``probability`` column."""
    return CHURN.predicted()
