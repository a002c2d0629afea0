"""Deduplicate and upsert the change feed of new and updated customer records."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from churnmill.functions.numbers import finite_or_null, parse_decimal
from churnmill.operators.cleaning import null_non_finite
from churnmill.operators.keyed import latest_per_key
from churnmill.schema import CUSTOMER_COLUMNS, CUSTOMER_ID, EXTRACT_LINES_SCHEMA, ROW_ID
from churnmill.sources.datasets import create_local_df

# The latest event takes precedence; ties are broken by the highest event ID.
EVENT_ORDER = ("event_time", "event_id")
EXTRACT_ORDER = ("file_name", "line_no", "line_id")


def latest_events(feed_df: DataFrame) -> DataFrame:
    """Return the latest event for each customer. The result is independent of batching and arrival order."""
    return latest_per_key(
        feed_df.filter(col(CUSTOMER_ID).isNotNull()), [CUSTOMER_ID], EVENT_ORDER
    )


def current_records(
    raw_df: DataFrame, extracts_df: DataFrame | None, events_df: DataFrame
) -> DataFrame:
    """Return one whole record per customer with its ``source``, preferring the feed, then extracts, then the raw table.

    Within a source the latest record is used: by ``EVENT_ORDER``, ``EXTRACT_ORDER`` and ``row_id`` respectively.
    Existing customers keep their highest ``row_id``; new customers get a hash of their ID. Partial
    aggregation reduces each customer to one candidate per task before the shuffle.
    """
    if extracts_df is None:
        extracts_df = create_local_df(
            raw_df.sparkSession, [], EXTRACT_LINES_SCHEMA
        ).select(*EXTRACT_ORDER)
    sources = {
        "raw": raw_df.select(ROW_ID, *CUSTOMER_COLUMNS),
        "extract": extracts_df,
        "feed": events_df,
    }
    ranked_dfs = [
        df.withColumns({"source": lit(name), "rank": lit(rank)})
        for rank, (name, df) in enumerate(sources.items())
    ]
    candidates_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), ranked_dfs
    )
    precedence = struct("rank", *EVENT_ORDER, *EXTRACT_ORDER, ROW_ID)
    latest_df = (
        null_non_finite(candidates_df)
        .filter(col(CUSTOMER_ID).isNotNull())
        .groupBy(CUSTOMER_ID)
        .agg(
            max_by(struct(*CUSTOMER_COLUMNS[1:], "source"), precedence).alias("record"),
            coalesce(F.max(ROW_ID), _new_customer_row_id()).alias(ROW_ID),
        )
    )
    return latest_df.select(ROW_ID, CUSTOMER_ID, "record.*")


def with_merge_actions(merged_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Add each current record's ``merge_action`` (kept, inserted or updated) and the applied ``event_id``."""
    action = (
        when(isnull("event_id"), "kept")
        .when(col(ROW_ID) == _new_customer_row_id(), "inserted")
        .otherwise("updated")
    )
    return merged_df.join(
        events_df.select(CUSTOMER_ID, "event_id"), CUSTOMER_ID, "left"
    ).withColumn("merge_action", action)


def _new_customer_row_id() -> Column:
    return xxhash64(CUSTOMER_ID)


def deduplicate_events(feed_df: DataFrame) -> DataFrame:
    """Return one row per ``event_id``."""
    return latest_per_key(feed_df, ["event_id"], ["event_time"])


def filter_new_events(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the deduplicated events of ``batch_df`` that are not yet in ``stored_df``.

    Unlike a watermark, this is exact however late a duplicate arrives. Duplicates share an event time, so
    only stored IDs within the batch's dates and ID range are read; other files are skipped using their
    statistics. This requires a stored ``event_date``: Spark doesn't prune on timestamps without a time zone.
    """
    dated_df = batch_df.withColumn("event_date", col("event_time").cast("date"))
    event_dates, min_id, max_id = dated_df.agg(
        collect_set("event_date"), F.min("event_id"), F.max("event_id")
    ).first()
    existing_df = stored_df.filter(
        col("event_date").isin(event_dates) & col("event_id").between(min_id, max_id)
    )
    return deduplicate_events(dated_df).join(
        existing_df.select("event_id"), "event_id", "left_anti"
    )


def daily_quality(events_df: DataFrame) -> DataFrame:
    """Compute daily event counts, missing-value counts and the sum of charges. All are additive across days."""
    monthly_charges = finite_or_null(col("monthly_charges"))
    return events_df.groupBy(col("event_time").cast("date").alias("event_date")).agg(
        count("*").alias("event_count"),
        count_if(isnull(CUSTOMER_ID)).alias("missing_customer_id"),
        count_if(isnull("tenure")).alias("missing_tenure"),
        count_if(monthly_charges.isNull()).alias("missing_monthly_charges"),
        count_if(parse_decimal(col("total_charges")).isNull()).alias(
            "missing_total_charges"
        ),
        F.sum(monthly_charges).alias("monthly_charges_sum"),
    )
