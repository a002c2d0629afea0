"""Evaluation metrics for logged scores, per run and evaluation set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churnmill.functions.metrics import ChurnCosts
from churnmill.operators import curves, drift, evaluation
from churnmill.operators.evaluation import RUN_EVAL_SET_KEY
from churnmill.plans.evaluation import evaluate_scores
from churnmill.queries.common import REQUEST
from churnmill.sources.datasets import read_table
from churnmill.sources.workspace import Workspace


def _read_scores(spark: SparkSession, data_dir: str, *eval_sets: str) -> DataFrame:
    scores_df = read_table(spark, data_dir, "score_log")
    return (
        scores_df.filter(col("eval_set").isin(*eval_sets)) if eval_sets else scores_df
    )


def _build_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_sweep(_read_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, as counts and as rates normalized by true class."""
    return evaluation.confusion_matrix(_read_scores(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, plus precision, recall and F1 for the churn class."""
    return evaluation.classification_metrics(_read_scores(spark, data_dir))


def metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation metrics and the loss, named as in the run log."""
    summary_df = evaluation.classification_metrics(
        _read_scores(spark, data_dir, "training", "val")
    )
    return evaluation.metric_records(
        summary_df,
        [name for name in summary_df.columns if name not in RUN_EVAL_SET_KEY],
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean negative log-likelihood."""
    return evaluation.log_loss(_read_scores(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates in ten probability bins."""
    return evaluation.calibration_curve(_read_scores(spark, data_dir))


def business_value(
    spark: SparkSession, data_dir: str, costs: ChurnCosts = ChurnCosts()
) -> DataFrame:
    """Compute the dollar value of each run's predictions on its test set."""
    return evaluation.business_value(
        _read_scores(spark, data_dir, "test"), ["run_id"], costs
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test metrics by contract type, to find segments where a model underperforms."""
    customers_df = read_table(spark, data_dir, "subscribers")
    return evaluation.metrics_by_segment(
        _read_scores(spark, data_dir, "test"), customers_df, "contract"
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each run's live and validation score distributions."""
    return drift.score_drift(_read_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of the ROC curve."""
    return curves.roc_curve(_build_threshold_sweep(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of the precision-recall curve."""
    return curves.pr_curve(_build_threshold_sweep(spark, data_dir))


def lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift: the churn rate of customers at or above each threshold, relative to the overall rate."""
    return curves.lift_curve(_build_threshold_sweep(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return curves.summarize_metrics(_build_threshold_sweep(spark, data_dir)).select(
        *RUN_EVAL_SET_KEY, "positives", "negatives", "roc_auc"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the step-wise area under the precision-recall curve."""
    return curves.summarize_metrics(_build_threshold_sweep(spark, data_dir)).select(
        *RUN_EVAL_SET_KEY, "positives", "average_precision"
    )


def best_threshold_by_value(
    spark: SparkSession, data_dir: str, costs: ChurnCosts = ChurnCosts()
) -> DataFrame:
    """Select each run's most profitable threshold on the validation set and report its value on the test set."""
    return curves.best_thresholds(_read_scores(spark, data_dir), costs)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job, which also writes confusion matrices and curves, and return its summary metrics."""
    with Workspace.scratch(spark) as workspace:
        return evaluate_scores(workspace, _read_scores(spark, data_dir), REQUEST).read()


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the area under the ROC curve to within 0.005, usually without sorting the scores."""
    return curves.approx_roc_auc(_read_scores(spark, data_dir))


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC curve with 21 points, so it can be plotted regardless of input size."""
    return curves.approx_roc_curve(_read_scores(spark, data_dir))
