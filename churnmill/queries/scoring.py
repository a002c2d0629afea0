"""Scoring queries: batch inference and diagnostics using the production model's saved tree ensembles."""

from pyspark.sql import DataFrame, SparkSession

from churnmill.models import diagnostics
from churnmill.models.ensemble import signature_report
from churnmill.models.loading import require_deployment
from churnmill.models.scoring import loss_by_tree_count
from churnmill.operators.encoding import CHURN_ROLES
from churnmill.operators.versions import filter_to_version, last_two_versions
from churnmill.plans import promotion, scoring
from churnmill.queries.common import (
    REQUEST,
    read_current_version,
    empty_on_model_error,
    filter_test_split,
    create_seeded_registry,
    named_view,
)
from churnmill.schema import (
    ADD_ON_COUNT,
    CHALLENGER,
    CHAMPION,
    CUSTOMER_ID,
    FEATURE_COLUMNS,
    LABEL,
    PRODUCTION_MODEL,
    ROW_ID,
    SPLIT,
)
from churnmill.sources.datasets import read_table, read_tables


@empty_on_model_error(
    "row_id bigint, customer_id string, split string, churn string, model_version bigint, "
    "probability double, predictions string"
)
def score_with_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest table version with the Champion and return the predictions saved for dashboards."""
    registry = create_seeded_registry(spark, data_dir)
    with registry.workspace, named_view(
        spark, data_dir, "training_versions"
    ) as source_view:
        predictions_df = scoring.score_table(registry, source_view, REQUEST).read()
    return predictions_df.select(
        ROW_ID, CUSTOMER_ID, SPLIT, LABEL, "model_version", "probability", "predictions"
    )


@empty_on_model_error(
    "customer_id string, refresh_action string, probability double, predictions string"
)
def refresh_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh predictions from the previous table version to the latest, scoring only new or changed rows."""
    registry = create_seeded_registry(spark, data_dir)
    history_df = read_table(spark, data_dir, "training_versions")
    with registry.workspace:
        for version in last_two_versions(history_df):
            table = scoring.refresh_predictions(
                registry, filter_to_version(history_df, version), f"version {version}"
            )
    return table.read().select(
        CUSTOMER_ID, "refresh_action", "probability", "predictions"
    )


@empty_on_model_error(
    "contract string, internet_service string, row_count bigint, predicted_churners bigint, "
    "mean_probability double, charges_at_risk double"
)
def churn_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted churners and monthly revenue at risk by contract and internet service."""
    registry = create_seeded_registry(spark, data_dir)
    with registry.workspace:
        return scoring.refresh_dashboard(
            registry, read_table(spark, data_dir, "subscribers"), REQUEST
        ).read()


@empty_on_model_error(
    "row_id bigint, customer_id string, probability double, base_value double, "
    + ", ".join(f"{name}_effect double" for name in (*FEATURE_COLUMNS, ADD_ON_COUNT))
)
def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the Champion's log-odds for each current customer into per-feature contributions."""
    registry = create_seeded_registry(spark, data_dir)
    with registry.workspace, named_view(
        spark, data_dir, "training_versions"
    ) as source_view:
        return scoring.explain_table(registry, source_view, REQUEST).read()


def compare_model_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dollar value of the Challenger and the Champion on the current test split."""
    registry = create_seeded_registry(spark, data_dir)
    return promotion.compare_model_value(
        registry, PRODUCTION_MODEL, read_current_version(spark, data_dir)
    )


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model on each table version's test split to separate model regressions from data drift."""
    return scoring.backtest(
        *read_tables(spark, data_dir, "saved_models", "training_versions")
    )


@empty_on_model_error(
    "split string, tree_count int, example_count bigint, log_loss double"
)
def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Champion's train and test log loss by tree count to diagnose overfitting or underfitting."""
    champion = require_deployment(
        create_seeded_registry(spark, data_dir), PRODUCTION_MODEL, CHAMPION
    )
    return loss_by_tree_count(
        read_current_version(spark, data_dir), champion.model, SPLIT
    )


@empty_on_model_error(
    "input_name string, example_count bigint, log_loss double, log_loss_increase double, changed_decisions bigint"
)
def input_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ablation importance: the increase in the Champion's test log loss when each feature is set to null."""
    champion = require_deployment(
        create_seeded_registry(spark, data_dir), PRODUCTION_MODEL, CHAMPION
    )
    test_df = filter_test_split(read_current_version(spark, data_dir))
    return diagnostics.ablation_importance(test_df, champion.model, CHURN_ROLES.columns)


@empty_on_model_error(
    "both_right bigint, only_challenger_right bigint, only_champion_right bigint, both_wrong bigint, "
    "z_score double, is_significant boolean"
)
def challenger_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test to check whether the Challenger and the Champion differ significantly on the test split."""
    registry = create_seeded_registry(spark, data_dir)
    models = (
        require_deployment(registry, PRODUCTION_MODEL, alias).model
        for alias in (CHALLENGER, CHAMPION)
    )
    return diagnostics.mcnemar_test(
        filter_test_split(read_current_version(spark, data_dir)), *models
    )


def model_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the latest table version against each saved model's input signature and count missing values."""
    return signature_report(
        read_table(spark, data_dir, "saved_models"),
        read_current_version(spark, data_dir),
    )
