"""DuckDB SQL reference implementations of ``queries.registry``."""

from churnmill.queries.common_sql import (
    ALIASES_CTE,
    EVALUABLE_SCORES_CTE,
    LATEST_METRICS_CTE,
    listed,
    count_if,
)

_HAS_SCORE = "customer_id IS NOT NULL AND probability BETWEEN 0 AND 1"
_HAS_VALID_DESCRIPTION = "coalesce(length(description) > 20, false)"

_CHALLENGER_PAIRS_CTE = f"""{ALIASES_CTE}, contests AS (
    SELECT model_name, a.model_version AS challenger_version, b.model_version AS champion_version,
        a.run_id AS challenger_run, b.run_id AS champion_run, a.description
    FROM (FROM aliases WHERE model_alias = 'Challenger') a
    LEFT JOIN (FROM aliases WHERE model_alias = 'Champion') b USING (model_name)
)"""

_METRIC_GATE_CTE = f"""{_CHALLENGER_PAIRS_CTE}, {LATEST_METRICS_CTE}, gated AS (
    SELECT c.*, a.val_f1 AS challenger_f1, b.val_f1 AS champion_f1,
        CASE WHEN a.val_f1 IS NULL THEN 'challenger_unscored' WHEN champion_version IS NULL THEN 'no_champion'
            WHEN b.val_f1 IS NULL THEN 'champion_unscored' WHEN a.val_f1 > b.val_f1 THEN 'better'
            WHEN a.val_f1 = b.val_f1 THEN 'equal' ELSE 'worse' END AS gate_result,
        gate_result IN ('no_champion', 'better', 'equal') AS metric_f1_passed
    FROM contests c LEFT JOIN run_f1 a ON a.run_id = challenger_run LEFT JOIN run_f1 b ON b.run_id = champion_run
)"""

LATEST_EXPERIMENT = """
SELECT model_name, count(experiment_id) OVER (PARTITION BY model_name) AS match_count,
    experiment_id, experiment_name, last_update_time
FROM registered_models LEFT JOIN experiments ON starts_with(experiment_name, experiment_prefix)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY last_update_time DESC NULLS LAST, experiment_id) = 1"""

BEST_RUN = f"""
WITH {LATEST_METRICS_CTE}
SELECT experiment_id, (row_number() OVER (
        PARTITION BY experiment_id ORDER BY val_f1 DESC NULLS LAST, start_time DESC, run_id
    ))::INTEGER AS run_rank, run_id, start_time, val_f1
FROM runs LEFT JOIN run_f1 USING (run_id) WHERE run_status = 'FINISHED' AND run_name = 'baseline'
QUALIFY run_rank <= 3"""

PARAMETER_EFFECTS = f"""
WITH {LATEST_METRICS_CTE}, settings AS (
    SELECT DISTINCT * FROM (
        SELECT run_id, val_f1, unnest(params, recursive := true)
        FROM runs JOIN run_f1 USING (run_id) WHERE run_status = 'FINISHED'
    )
)
SELECT param_name, param_value, count(*) AS run_count, avg(val_f1) AS mean_f1, max(val_f1) AS best_f1,
    first(run_id ORDER BY val_f1 DESC, run_id) AS best_run_id
FROM settings WHERE param_name IS NOT NULL AND param_value IS NOT NULL GROUP BY ALL"""

_VERSION_METRIC_NAMES = (
    "val_f1_score",
    "training_f1_score",
    "val_precision_score",
    "val_recall_score",
    "val_roc_auc",
)

VERSION_METRICS = f"""
WITH {LATEST_METRICS_CTE}
SELECT *, training_f1_score - val_f1_score AS f1_gap FROM (
    SELECT model_name, model_version, run_id, run_name, run_status,
        {listed(f"max(metric_value) FILTER (metric_name = '{name}') AS {name}" for name in _VERSION_METRIC_NAMES)}
    FROM model_versions LEFT JOIN runs USING (run_id) LEFT JOIN last_metrics USING (run_id) GROUP BY ALL
)"""

RESOLVE_ALIASES = f"WITH {ALIASES_CTE} SELECT * EXCLUDE (description) FROM aliases"

ALIAS_HISTORY = """
SELECT event_seq, model_name, model_alias, model_version, set_at AS valid_from,
    lead(set_at) OVER in_order AS valid_to, lag(model_version) OVER in_order AS previous_version,
    CASE sign(model_version - previous_version)
        WHEN 1 THEN 'advance' WHEN 0 THEN 'repeat' WHEN -1 THEN 'rollback' ELSE 'first' END AS change_type
FROM alias_events WINDOW in_order AS (PARTITION BY model_name, model_alias ORDER BY event_seq)"""

CHAMPION_LINEAGE = f"""
WITH {ALIASES_CTE}, sizes AS (
    SELECT table_version, {count_if("split = 'train'")} AS train_rows FROM training_versions GROUP BY ALL
)
SELECT model_name, model_version, run_id, experiment_name, r.table_version, train_rows,
    CASE WHEN r.table_version IS NOT NULL
        THEN (SELECT count(*) FROM sizes later WHERE later.table_version > r.table_version) END AS versions_behind
FROM aliases LEFT JOIN runs r USING (run_id) LEFT JOIN experiments USING (experiment_id)
LEFT JOIN sizes USING (table_version) WHERE model_alias = 'Champion'"""

DESCRIPTION_GATE = f"""
SELECT model_name, model_version, length(description)::INTEGER AS description_length,
    {_HAS_VALID_DESCRIPTION} AS has_description,
    CASE WHEN has_description THEN 'ok' WHEN coalesce(description, '') = '' THEN 'absent'
        ELSE 'too_short' END AS gate_result
FROM model_versions"""

METRIC_GATE = f"WITH {_METRIC_GATE_CTE} SELECT * EXCLUDE (challenger_run, champion_run, description) FROM gated"

# A recursive CTE applies the promotion rule to each model's versions in order, mirroring the rule's definition.
REPLAY_PROMOTIONS = f"""
WITH RECURSIVE {LATEST_METRICS_CTE}, steps AS (
    SELECT model_name, model_version, val_f1, {_HAS_VALID_DESCRIPTION} AND val_f1 IS NOT NULL AS eligible,
        row_number() OVER (PARTITION BY model_name ORDER BY model_version) AS step
    FROM model_versions LEFT JOIN run_f1 USING (run_id)
), replay AS (
    SELECT DISTINCT model_name, 0::BIGINT AS step, NULL::BIGINT AS model_version, NULL::DOUBLE AS val_f1,
        false AS promoted, NULL::BIGINT AS champion_after, NULL::DOUBLE AS champion_f1
    FROM steps
    UNION ALL
    SELECT s.model_name, s.step, s.model_version, s.val_f1,
        s.eligible AND coalesce(s.val_f1 >= r.champion_f1, true) AS wins,
        CASE WHEN wins THEN s.model_version ELSE r.champion_after END,
        CASE WHEN wins THEN s.val_f1 ELSE r.champion_f1 END
    FROM replay r JOIN steps s ON s.model_name = r.model_name AND s.step = r.step + 1
)
SELECT * EXCLUDE (step) FROM replay WHERE step > 0"""

REGISTER_BEST_RUNS = f"""
SELECT model_name,
    (SELECT coalesce(max(model_version), 0) + 1 FROM model_versions v WHERE v.model_name = e.model_name)
        AS model_version,
    experiment_id, run_id, val_f1, round_even(val_f1, 4) AS f1_tag,
    printf('Reaches a validation F1 of %.2f%% in training run %d.', 100 * f1_tag, run_id) AS description,
    'Challenger' AS model_alias
FROM ({LATEST_EXPERIMENT}) e JOIN ({BEST_RUN}) USING (experiment_id) WHERE run_rank = 1 AND val_f1 IS NOT NULL"""

VALIDATE_AND_PROMOTE = f"""
WITH {_METRIC_GATE_CTE}, {EVALUABLE_SCORES_CTE}, run_values AS (
    SELECT run_id, 2000 * {count_if("churn = 'Yes'")} - 500 * {count_if("probability > 0.5")} AS dollars
    FROM judged WHERE eval_set = 'test' GROUP BY run_id
)
SELECT model_name, challenger_version, champion_version, {_HAS_VALID_DESCRIPTION} AS has_description, metric_f1_passed,
    has_description AND metric_f1_passed AS promoted,
    CASE WHEN promoted THEN challenger_version ELSE champion_version END AS new_champion_version,
    coalesce(a.dollars, 0) AS challenger_value, coalesce(b.dollars, 0) AS champion_value
FROM gated LEFT JOIN run_values a ON a.run_id = challenger_run LEFT JOIN run_values b ON b.run_id = champion_run"""

CHALLENGER_DISAGREEMENT = f"""
WITH {_CHALLENGER_PAIRS_CTE}, highest AS (
    SELECT run_id, customer_id, max(probability) AS p FROM score_log
    WHERE eval_set = 'test' AND {_HAS_SCORE} GROUP BY ALL
), shared AS (
    SELECT model_name, a.p AS challenger, b.p AS champion
    FROM contests JOIN highest a ON a.run_id = challenger_run
    JOIN highest b ON b.run_id = champion_run AND b.customer_id = a.customer_id
)
SELECT model_name, count(challenger) AS shared_customers,
    {count_if("challenger > 0.5 AND champion > 0.5")} AS both_flag,
    {count_if("challenger > 0.5 AND champion <= 0.5")} AS only_challenger,
    {count_if("challenger <= 0.5 AND champion > 0.5")} AS only_champion,
    {count_if("challenger <= 0.5 AND champion <= 0.5")} AS neither_flag,
    avg(abs(challenger - champion)) AS mean_abs_gap
FROM contests LEFT JOIN shared USING (model_name)
WHERE challenger_run IS NOT NULL AND champion_run IS NOT NULL GROUP BY model_name"""

RETENTION_TARGETS = f"""
WITH {ALIASES_CTE}, current_scores AS (
    FROM score_log WHERE eval_set = 'live' AND {_HAS_SCORE}
    QUALIFY row_number() OVER (PARTITION BY run_id, customer_id ORDER BY scored_at DESC, probability DESC) = 1
)
SELECT model_name,
    (row_number() OVER (PARTITION BY model_name ORDER BY probability DESC, customer_id))::INTEGER AS target_rank,
    customer_id, probability, scored_at
FROM aliases JOIN current_scores USING (run_id) WHERE model_alias = 'Champion' AND probability > 0.5
QUALIFY target_rank <= 100"""

LIVE_SCORE_AUDIT = f"""
WITH crownings AS (
    SELECT e.*, run_id FROM alias_events e LEFT JOIN model_versions USING (model_name, model_version)
    WHERE model_alias = 'Champion'
), audited AS (
    SELECT run_id, scored_at, EXISTS (
        FROM crownings c WHERE c.run_id = s.run_id AND c.set_at <= s.scored_at AND NOT EXISTS (
            FROM crownings later
            WHERE later.model_name = c.model_name AND later.event_seq > c.event_seq AND later.set_at <= s.scored_at
        )
    ) AS approved
    FROM score_log s WHERE eval_set = 'live'
)
SELECT run_id, count(*) AS live_rows, {count_if("approved")} AS approved_rows,
    {count_if("NOT approved")} AS unapproved_rows, min(scored_at) FILTER (NOT approved) AS first_unapproved,
    max(scored_at) FILTER (NOT approved) AS last_unapproved
FROM audited GROUP BY run_id"""

LABEL_LIVE_SCORES = """
WITH live AS MATERIALIZED (
    SELECT row_number() OVER () AS score_no,
        * REPLACE (if(probability BETWEEN 0 AND 1, probability, NULL) AS probability)
    FROM score_log WHERE eval_set = 'live'
), reports AS (
    FROM subscriber_feed WHERE churn IN ('Yes', 'No')
)
SELECT run_id, live.customer_id, scored_at, probability, event_id, event_time AS reported_at,
    reports.churn AS reported_churn, if(live.churn IN ('Yes', 'No'), live.churn, reports.churn) AS outcome,
    ['tn', 'fp', 'fn', 'tp'][1 + 2 * (outcome = 'Yes')::INTEGER + (probability > 0.5)::INTEGER] AS verdict
FROM live LEFT JOIN reports ON reports.customer_id = live.customer_id AND event_time > scored_at
QUALIFY row_number() OVER (PARTITION BY score_no ORDER BY event_time, event_id DESC) = 1"""
