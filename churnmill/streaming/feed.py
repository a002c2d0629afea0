"""Scoring and monitoring of the customer record feed, which contains duplicate and late events.

Events are deduplicated against the stored events rather than streaming state. The state store would
have to retain every ID indefinitely, and all duplicates of an event would be shuffled to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide
from pyspark.sql.types import DateType, StructField, StructType

from churnmill.models.loading import Deployment
from churnmill.models.scoring import score
from churnmill.operators.cleaning import engineer_features
from churnmill.operators.feed import EVENT_ORDER, daily_quality, filter_new_events
from churnmill.operators.keyed import latest_per_key
from churnmill.schema import CUSTOMER_ID, FEATURE_COLUMNS
from churnmill.sources.workspace import Workspace
from churnmill.streaming.running import RunningStream, upsert_aggregates, start

EVENT_PREDICTIONS_SCHEMA = (
    "event_id bigint, event_time timestamp_ntz, customer_id string, model_version bigint, "
    "probability double, predictions string"
)

# Compacted batches are sorted by these columns so that ``filter_new_events`` can skip files.
_SORT_COLUMNS = ("event_date", "event_id")


def _score_events(events_df: DataFrame, deployment: Deployment) -> DataFrame:
    version = lit(deployment.model_version).cast("bigint")
    return score(engineer_features(events_df), deployment.model).withColumn(
        "model_version", version
    )


def score_events(
    workspace: Workspace,
    feed_df: DataFrame,
    deployment: Deployment,
    name: str = "event_predictions",
    interval: str | None = None,
) -> RunningStream:
    """Append one prediction per event. Restart the stream to switch to another model."""
    sink = workspace.log(
        name, f"{EVENT_PREDICTIONS_SCHEMA}, event_date date", sorted_by=_SORT_COLUMNS
    )

    def write_batch(batch_df: DataFrame, request_id: str) -> None:
        sink.append(
            _score_events(filter_new_events(batch_df, sink.read()), deployment),
            request_id,
        )

    return RunningStream(
        start(feed_df, workspace, name, sink, write_batch, interval),
        lambda: sink.read().drop("event_date"),
    )


def upsert_latest_predictions(
    workspace: Workspace,
    feed_df: DataFrame,
    deployment: Deployment,
    name: str = "latest_predictions",
    interval: str | None = None,
) -> RunningStream:
    """Upsert the prediction for each customer's latest event. Streaming state holds one event per customer."""
    events_df = feed_df.filter(col(CUSTOMER_ID).isNotNull()).select(
        CUSTOMER_ID, *EVENT_ORDER, *FEATURE_COLUMNS
    )
    latest_df = latest_per_key(events_df, [CUSTOMER_ID], EVENT_ORDER)
    columns = [
        CUSTOMER_ID,
        "event_id",
        "event_time",
        "model_version",
        "probability",
        "predictions",
    ]
    return upsert_aggregates(
        _score_events(latest_df, deployment).select(columns),
        workspace,
        name,
        [CUSTOMER_ID],
        interval,
    )


def monitor_data_quality(
    workspace: Workspace,
    feed_df: DataFrame,
    name: str = "feed_quality",
    interval: str | None = None,
) -> RunningStream:
    """Maintain daily missing-value counts and the mean charge, updating days that receive late events."""
    monitored_df = feed_df.select(
        *EVENT_ORDER, CUSTOMER_ID, "tenure", "monthly_charges", "total_charges"
    )
    event_schema = StructType(
        [*monitored_df.schema, StructField("event_date", DateType())]
    )
    event_log = workspace.log(f"{name}_events", event_schema, sorted_by=_SORT_COLUMNS)
    daily_log = workspace.log(name, daily_quality(monitored_df).schema, ["event_date"])

    def write_batch(batch_df: DataFrame, request_id: str) -> None:
        updates_df = daily_quality(
            event_log.append(filter_new_events(batch_df, event_log.read()), request_id)
        )
        with daily_log.listed_once():
            if not daily_log.is_empty():
                existing_df = daily_log.read().join(
                    updates_df, "event_date", "left_semi"
                )
                sum_exprs = [
                    F.sum(metric).alias(metric) for metric in updates_df.columns[1:]
                ]
                updates_df = (
                    updates_df.unionByName(existing_df)
                    .groupBy("event_date")
                    .agg(*sum_exprs)
                )
            daily_log.append(updates_df, request_id)

    def read_metrics() -> DataFrame:
        charge_count = col("event_count") - col("missing_monthly_charges")
        mean_charge = try_divide("monthly_charges_sum", charge_count)
        return (
            daily_log.read()
            .withColumn("mean_monthly_charges", mean_charge)
            .drop("monthly_charges_sum")
        )

    return RunningStream(
        start(monitored_df, workspace, name, event_log, write_batch, interval),
        read_metrics,
    )
