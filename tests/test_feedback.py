"""Tests for the as-of join of live scores with delayed outcome labels."""

import math
from datetime import datetime

from pyspark.sql.functions import lit, spark_partition_id

from churnmill.operators.asof import with_next_event
from churnmill.operators.ordered import HOT_GROUP_SETTING
from churnmill.plans.feedback import label_live_scores
from churnmill.schema import SCORE_LOG_SCHEMA
from tests.comparing import sorted_rows

FEED_SCHEMA = (
    "event_id bigint, event_time timestamp_ntz, customer_id string, churn string"
)


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


def test_label_live_scores_overwrites_table_when_outcomes_arrive(
    spark, workspace, frame
):
    scores_df = frame(
        SCORE_LOG_SCHEMA,
        (1, "live", "a", None, 0.9, day(1)),
        (1, "live", "a", None, 0.9, day(1)),
        (2, "live", "a", "yes", 0.5, day(3)),
        (3, "live", "a", "No", 0.6, day(2)),
        (4, "live", "a", None, math.nan, day(2)),
        (5, "live", "a", None, 0.2, day(5)),
        (6, "live", None, "Yes", 0.0, day(1)),
        (7, "live", "A", None, 1.0, day(1)),
        (8, "test", "a", "Yes", 0.9, day(1)),
    )
    events = [
        (9, day(2), "a", "Pending"),
        (2, day(3), "a", "Yes"),
        (1, day(3), "a", "No"),
        (2, day(3), "a", "Yes"),
    ]
    events += [(-(2**63), day(5), "a", "No"), (4, day(5), None, "No")]
    assert (
        label_live_scores(workspace, scores_df, frame(FEED_SCHEMA), "monday")
        .read()
        .filter("event_id IS NULL")
        .count()
        == 8
    )
    table = label_live_scores(
        workspace, scores_df, frame(FEED_SCHEMA, *events), "friday"
    )
    assert sorted_rows(spark.table(table.name).drop("customer_id", "scored_at")) == [
        (1, 0.9, 2, day(3), "Yes", "Yes", "tp"),
        (1, 0.9, 2, day(3), "Yes", "Yes", "tp"),
        (2, 0.5, -(2**63), day(5), "No", "No", "tn"),
        (3, 0.6, 2, day(3), "Yes", "No", "fp"),
        (4, None, 2, day(3), "Yes", "Yes", None),
        (5, 0.2, None, None, None, None, None),
        (6, 0.0, None, None, None, "Yes", "fn"),
        (7, 1.0, None, None, None, None, None),
    ]


def test_asof_join_spreads_skewed_key_across_partitions(spark, configured):
    left_df = spark.range(20_000).selectExpr("0 AS key", "id div 2 AS asked")
    events_df = spark.range(0, 10_000, 7).selectExpr("0 AS key", "id AS time")
    with configured(
        {
            HOT_GROUP_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        joined_df = with_next_event(
            left_df, events_df, ["key"], "asked", "time", lit(0)
        )
        rows = joined_df.select(
            "asked", "next_event.time", spark_partition_id().alias("task")
        ).collect()
    assert len(rows) == 20_000 and len({row.task for row in rows}) > 4
    assert all(
        row.time == (row.asked // 7 * 7 + 7 if row.asked < 9_996 else None)
        for row in rows
    )
