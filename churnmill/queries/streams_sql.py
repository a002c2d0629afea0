"""DuckDB SQL equivalents of the final results of ``queries.streams``."""

from churnmill.queries.common_sql import (
    CHAMPION_MODEL_CTE,
    F1,
    IS_EVALUABLE,
    LATEST_METRICS_CTE,
    PREDICTION,
    SCORED_CTE,
    prepare_records_sql,
    count_if,
)
from churnmill.queries.ingestion_sql import RECORDS_CTE

_EVENTS_CTE = f"events AS ({prepare_records_sql('(SELECT DISTINCT ON (event_id) * FROM subscriber_feed)')})"

STREAM_INGEST_EXTRACTS = f"""
WITH {RECORDS_CTE}
SELECT file_name, count(*) AS record_count, {count_if("churn = 'Yes'")} AS churners,
    {count_if("total_charges IS NULL")} AS missing_total_charges,
    sum(num_optional_services)::BIGINT AS optional_services
FROM ({prepare_records_sql("records")}) GROUP BY file_name"""

STREAM_SCORE_FEED = f"""
WITH RECURSIVE {CHAMPION_MODEL_CTE}, {_EVENTS_CTE}, records AS (SELECT event_id AS id, * FROM events), {SCORED_CTE}
SELECT event_id, event_time, customer_id, model_version, probability, {PREDICTION} AS predictions
FROM scored JOIN models USING (run_id)"""

STREAM_LATEST_PREDICTIONS = f"""
SELECT customer_id, event_id, event_time, probability, predictions
FROM ({STREAM_SCORE_FEED}) WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_time DESC, event_id DESC) = 1"""

STREAM_FEED_QUALITY = f"""
WITH {_EVENTS_CTE}
SELECT event_time::DATE AS event_date, count(*) AS event_count,
    {count_if("customer_id IS NULL")} AS missing_customer_id, {count_if("tenure IS NULL")} AS missing_tenure,
    {count_if("monthly_charges IS NULL")} AS missing_monthly_charges,
    {count_if("total_charges IS NULL")} AS missing_total_charges, avg(monthly_charges) AS mean_monthly_charges
FROM events GROUP BY ALL"""

STREAM_LIVE_METRICS = f"""
WITH outcomes AS (
    SELECT run_id, date_trunc('week', scored_at)::DATE AS week_start,
        CASE WHEN {IS_EVALUABLE} THEN churn END AS truth, probability > 0.5 AS flagged
    FROM score_log WHERE eval_set = 'live'
)
SELECT *, {F1} AS f1_score FROM (
    SELECT run_id, week_start,
        {count_if("truth = 'No' AND NOT flagged")} AS tn, {count_if("truth = 'No' AND flagged")} AS fp,
        {count_if("truth = 'Yes' AND NOT flagged")} AS fn, {count_if("truth = 'Yes' AND flagged")} AS tp,
        {count_if("truth IS NULL")} AS unjudged_count
    FROM outcomes GROUP BY ALL
)"""

STREAM_BEST_RUN = f"""
WITH {LATEST_METRICS_CTE}
SELECT experiment_id, count(*) OVER (PARTITION BY experiment_id) AS candidate_count, run_id, val_f1
FROM runs JOIN run_f1 USING (run_id) WHERE run_status = 'FINISHED' AND run_name = 'baseline'
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY val_f1 DESC, start_time DESC, run_id) = 1"""

STREAM_RESOLVE_ALIASES = """
SELECT model_name,
    arg_max(model_version, event_seq) FILTER (model_alias = 'Champion') AS champion_version,
    arg_max(model_version, event_seq) FILTER (model_alias = 'Challenger') AS challenger_version,
    arg_max(set_at, event_seq) FILTER (model_alias = 'Champion') AS champion_set_at,
    challenger_version IS NOT NULL AND challenger_version IS DISTINCT FROM champion_version AS awaiting_validation
FROM alias_events WHERE model_alias IN ('Champion', 'Challenger') GROUP BY model_name"""
