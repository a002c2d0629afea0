"""Tests that every query expressible in SQL returns the same result as its reference SQL."""

import pytest

from churnmill.operators import keyed
from churnmill.operators.ordered import HOT_GROUP_SETTING
from churnmill.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    profiling,
    profiling_sql,
    registry,
    registry_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    versions,
    versions_sql,
)
from tests import awkward
from tests.cases import each, run_cases_concurrently
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.csv_ingest: ingestion_sql.CSV_INGEST,
    ingestion.csv_ingest_by_header: ingestion_sql.CSV_INGEST_BY_HEADER,
    ingestion.csv_infer_types: ingestion_sql.CSV_INFER_TYPES,
    ingestion.extract_quarantine: ingestion_sql.EXTRACT_QUARANTINE,
    ingestion.merge_subscriber_feed: ingestion_sql.MERGE_SUBSCRIBER_FEED,
    versions.publish_table_version: versions_sql.PUBLISH_TABLE_VERSION,
    versions.table_version_scan: versions_sql.TABLE_VERSION_SCAN,
    versions.table_version_diff: versions_sql.TABLE_VERSION_DIFF,
    versions.split_balance: versions_sql.SPLIT_BALANCE,
    versions.split_leakage: versions_sql.SPLIT_LEAKAGE,
    versions.feature_drift: versions_sql.FEATURE_DRIFT,
    profiling.explore_raw_table: profiling_sql.EXPLORE_RAW_TABLE,
    profiling.head_rows: profiling_sql.HEAD_ROWS,
    profiling.null_counts: profiling_sql.NULL_COUNTS,
    profiling.numeric_summary: profiling_sql.NUMERIC_SUMMARY,
    profiling.value_shares: profiling_sql.VALUE_SHARES,
    profiling.category_by_class: profiling_sql.CATEGORY_BY_CLASS,
    profiling.box_stats: profiling_sql.BOX_STATS,
    profiling.box_outliers: profiling_sql.BOX_OUTLIERS,
    profiling.density_by_class: profiling_sql.DENSITY_BY_CLASS,
    features.coerce_numeric: features_sql.COERCE_NUMERIC,
    features.feature_table: features_sql.FEATURE_TABLE,
    features.encode_binary: features_sql.ENCODE_BINARY,
    features.encode_one_hot: features_sql.ENCODE_ONE_HOT,
    features.impute_and_standardize: features_sql.IMPUTE_AND_STANDARDIZE,
    features.assemble_features: features_sql.ASSEMBLE_FEATURES,
    features.fit_preprocessor: features_sql.FIT_PREPROCESSOR,
    features.encode_label: features_sql.ENCODE_LABEL,
    features.unseen_categories: features_sql.UNSEEN_CATEGORIES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.metrics_by_split: evaluation_sql.METRICS_BY_SPLIT,
    evaluation.log_loss: evaluation_sql.LOG_LOSS_BY_RUN,
    evaluation.calibration_curve: evaluation_sql.CALIBRATION_CURVE,
    evaluation.business_value: evaluation_sql.BUSINESS_VALUE,
    evaluation.metrics_by_segment: evaluation_sql.METRICS_BY_SEGMENT,
    evaluation.score_drift: evaluation_sql.SCORE_DRIFT,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.pr_curve: evaluation_sql.PR_CURVE,
    evaluation.lift_curve: evaluation_sql.LIFT_CURVE,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISION,
    evaluation.best_threshold_by_value: evaluation_sql.BEST_THRESHOLD_BY_VALUE,
    evaluation.evaluation_report: evaluation_sql.EVALUATION_REPORT,
    registry.latest_experiment: registry_sql.LATEST_EXPERIMENT,
    registry.best_run: registry_sql.BEST_RUN,
    registry.parameter_effects: registry_sql.PARAMETER_EFFECTS,
    registry.version_metrics: registry_sql.VERSION_METRICS,
    registry.resolve_aliases: registry_sql.RESOLVE_ALIASES,
    registry.alias_history: registry_sql.ALIAS_HISTORY,
    registry.champion_lineage: registry_sql.CHAMPION_LINEAGE,
    registry.description_gate: registry_sql.DESCRIPTION_GATE,
    registry.metric_gate: registry_sql.METRIC_GATE,
    registry.replay_promotions: registry_sql.REPLAY_PROMOTIONS,
    registry.register_best_runs: registry_sql.REGISTER_BEST_RUNS,
    registry.validate_and_promote: registry_sql.VALIDATE_AND_PROMOTE,
    registry.challenger_disagreement: registry_sql.CHALLENGER_DISAGREEMENT,
    registry.retention_targets: registry_sql.RETENTION_TARGETS,
    registry.live_score_audit: registry_sql.LIVE_SCORE_AUDIT,
    registry.label_live_scores: registry_sql.LABEL_LIVE_SCORES,
    scoring.score_with_champion: scoring_sql.SCORE_WITH_CHAMPION,
    scoring.refresh_predictions: scoring_sql.REFRESH_PREDICTIONS,
    scoring.churn_dashboard: scoring_sql.CHURN_DASHBOARD,
    scoring.compare_model_value: scoring_sql.COMPARE_MODEL_VALUE,
    scoring.backtest_saved_models: scoring_sql.BACKTEST_SAVED_MODELS,
    scoring.boosting_loss_curve: scoring_sql.BOOSTING_LOSS_CURVE,
    scoring.input_reliance: scoring_sql.INPUT_RELIANCE,
    scoring.challenger_significance: scoring_sql.CHALLENGER_SIGNIFICANCE,
    scoring.model_signature_check: scoring_sql.MODEL_SIGNATURE_CHECK,
    streams.stream_ingest_extracts: streams_sql.STREAM_INGEST_EXTRACTS,
    streams.stream_score_feed: streams_sql.STREAM_SCORE_FEED,
    streams.stream_latest_predictions: streams_sql.STREAM_LATEST_PREDICTIONS,
    streams.stream_feed_quality: streams_sql.STREAM_FEED_QUALITY,
    streams.stream_live_metrics: streams_sql.STREAM_LIVE_METRICS,
    streams.stream_best_run: streams_sql.STREAM_BEST_RUN,
    streams.stream_resolve_aliases: streams_sql.STREAM_RESOLVE_ALIASES,
}

# These queries sort rows within groups and use a different code path when a group is too large for one task.
ORDERING_QUERIES = [
    versions.feature_drift,
    profiling.numeric_summary,
    profiling.value_shares,
    profiling.box_stats,
    evaluation.roc_curve,
    evaluation.evaluation_report,
    evaluation.best_threshold_by_value,
    registry.alias_history,
    registry.champion_lineage,
    registry.replay_promotions,
    registry.live_score_audit,
    registry.label_live_scores,
]

BROADCAST_QUERIES = [
    versions.feature_drift,
    profiling.box_stats,
    profiling.box_outliers,
    registry.challenger_disagreement,
    registry.retention_targets,
]

CHAMPION_QUERIES = [
    scoring.score_with_champion,
    scoring.refresh_predictions,
    scoring.churn_dashboard,
    scoring.compare_model_value,
    scoring.boosting_loss_curve,
    scoring.input_reliance,
    scoring.challenger_significance,
    streams.stream_score_feed,
    streams.stream_latest_predictions,
]

VERSION_COMPARISON_QUERIES = [
    versions.table_version_scan,
    versions.table_version_diff,
    versions.feature_drift,
    scoring.refresh_predictions,
]

FIXED_ROW_QUERIES = [
    profiling.explore_raw_table,
    profiling.null_counts,
    profiling.numeric_summary,
    features.fit_preprocessor,
    scoring.compare_model_value,
]


def assert_query_matches_sql(query, spark, data_dir):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.fixture(scope="module")
def checks_on_the_sample(request, spark, sample_dir):
    return run_cases_concurrently(
        request, lambda query: assert_query_matches_sql(query, spark, sample_dir)
    )


@each(SQL_BY_QUERY)
def test_matches_sql_on_sample_data(query, checks_on_the_sample):
    checks_on_the_sample[query].result()


@pytest.fixture(scope="module")
def checks_on_awkward_rows(request, spark, awkward_dir):
    return run_cases_concurrently(
        request, lambda query: assert_query_matches_sql(query, spark, awkward_dir)
    )


@each(SQL_BY_QUERY)
def test_matches_sql_on_edge_cases(query, checks_on_awkward_rows):
    checks_on_awkward_rows[query].result()


@pytest.fixture(scope="module")
def checks_with_slicing(request, spark, awkward_dir, configured):
    with configured({HOT_GROUP_SETTING: "0"}):
        return run_cases_concurrently(
            request, lambda query: assert_query_matches_sql(query, spark, awkward_dir)
        )


@each(ORDERING_QUERIES)
def test_matches_sql_with_skew_handling_forced(query, checks_with_slicing):
    checks_with_slicing[query].result()


@each(BROADCAST_QUERIES)
def test_matches_sql_with_broadcast_disabled(
    query, spark, awkward_dir, configured, monkeypatch
):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 0)
    with configured(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_GROUP_SETTING: "0"}
    ):
        assert_query_matches_sql(query, spark, awkward_dir)


@each(CHAMPION_QUERIES)
def test_matches_sql_when_champion_model_is_missing(query, spark, tmp_path):
    tables = awkward.tables()
    tables["saved_models"] = [
        model for model in tables["saved_models"] if model["run_id"] != 1
    ]
    assert_query_matches_sql(query, spark, awkward.write_tables(tmp_path, tables))


@each(VERSION_COMPARISON_QUERIES)
def test_matches_sql_with_single_table_version(query, spark, tmp_path):
    tables = awkward.tables()
    tables["training_versions"] = [
        row for row in tables["training_versions"] if row["table_version"] == 9
    ]
    assert_query_matches_sql(query, spark, awkward.write_tables(tmp_path, tables))


@each(FIXED_ROW_QUERIES)
def test_matches_sql_on_empty_tables(query, spark, tmp_path):
    assert_query_matches_sql(
        query, spark, awkward.write_tables(tmp_path, dict.fromkeys(awkward.SCHEMAS, []))
    )


def test_lineage_counts_match_sql(spark, awkward_dir):
    counts_df = versions.dataset_lineage(spark, awkward_dir).drop("digest")
    assert_matches_sql(counts_df, versions_sql.DATASET_LINEAGE_COUNTS, awkward_dir)
