"""Streaming queries that process all available input files and return the resulting output."""

from pyspark.sql import DataFrame, SparkSession

from churnmill.models.loading import require_deployment
from churnmill.queries.common import empty_on_model_error, create_seeded_registry
from churnmill.schema import (
    ALIAS_EVENTS_SCHEMA,
    CHAMPION,
    FEED_SCHEMA,
    PRODUCTION_MODEL,
    RUN_METRICS_SCHEMA,
    SCORE_LOG_SCHEMA,
)
from churnmill.sources.datasets import read_table, stream_parquet, table_path
from churnmill.sources.extracts import stream_lines
from churnmill.sources.workspace import Workspace
from churnmill.streaming import extracts, feed, registry


def _read_stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table_name), schema)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_stream(spark, data_dir, "subscriber_feed", FEED_SCHEMA)


def stream_ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the extracts into the feature table and summarize the ingested records per file."""
    lines_df = stream_lines(spark, table_path(data_dir, "extract_lines"))
    return extracts.summarize_files(
        extracts.ingest_extracts(Workspace.scratch(spark), lines_df).result()
    )


@empty_on_model_error(feed.EVENT_PREDICTIONS_SCHEMA)
def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the deduplicated feed events with the Champion model."""
    model_registry = create_seeded_registry(spark, data_dir)
    champion = require_deployment(model_registry, PRODUCTION_MODEL, CHAMPION)
    return feed.score_events(
        model_registry.workspace, _feed(spark, data_dir), champion
    ).result()


@empty_on_model_error(
    "customer_id string, event_id bigint, event_time timestamp_ntz, probability double, predictions string"
)
def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Champion model's prediction for each customer's latest feed event."""
    model_registry = create_seeded_registry(spark, data_dir)
    champion = require_deployment(model_registry, PRODUCTION_MODEL, CHAMPION)
    stream = feed.upsert_latest_predictions(
        model_registry.workspace, _feed(spark, data_dir), champion
    )
    return stream.result().drop("model_version")


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's daily missing-value counts and mean monthly charge."""
    return feed.monitor_data_quality(
        Workspace.scratch(spark), _feed(spark, data_dir)
    ).result()


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix and F1 score of live predictions per run and week."""
    scores_df = _read_stream(spark, data_dir, "score_log", SCORE_LOG_SCHEMA)
    return registry.track_live_metrics(Workspace.scratch(spark), scores_df).result()


def stream_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's best finished baseline run after processing all logged metrics."""
    metrics_df = _read_stream(spark, data_dir, "run_metrics", RUN_METRICS_SCHEMA)
    return registry.track_best_runs(
        Workspace.scratch(spark), metrics_df, read_table(spark, data_dir, "runs")
    ).result()


def stream_resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's Champion and Challenger versions after processing all alias events."""
    events_df = _read_stream(spark, data_dir, "alias_events", ALIAS_EVENTS_SCHEMA)
    return registry.track_aliases(Workspace.scratch(spark), events_df).result()
