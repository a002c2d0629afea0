"""DuckDB reference SQL for ``queries.evaluation``."""

from churnmill.queries.common_sql import (
    CONFUSION_COUNTS,
    F1,
    EVALUABLE_SCORES_CTE,
    LIKELIHOOD,
    LOG_LOSS,
    safe_divide,
    count_if,
)

_COUNTS_CTE = f"{EVALUABLE_SCORES_CTE}, counts AS (SELECT run_id, eval_set, {CONFUSION_COUNTS} FROM judged GROUP BY ALL)"

# Each evaluable row, with cumulative class counts over the rows in its partition that score at least as high.
_RANKED_CTE = f"""{EVALUABLE_SCORES_CTE}, ranked AS (
    SELECT run_id, eval_set, churn, probability,
        dense_rank() OVER from_top AS point_no,
        {count_if("churn = 'Yes'")} OVER from_top AS flagged_yes, {count_if("churn = 'No'")} OVER from_top AS flagged_no,
        {count_if("churn = 'Yes'")} OVER whole AS positives, {count_if("churn = 'No'")} OVER whole AS negatives
    FROM judged WINDOW whole AS (PARTITION BY run_id, eval_set), from_top AS (whole ORDER BY probability DESC)
), points AS (SELECT DISTINCT * EXCLUDE (churn, probability), probability AS threshold FROM ranked)"""

CONFUSION_MATRIX = f"""
WITH {_COUNTS_CTE}
SELECT *, {safe_divide("tn", "tn + fp")} AS tn_rate, {safe_divide("fp", "tn + fp")} AS fp_rate,
    {safe_divide("fn", "fn + tp")} AS fn_rate, {safe_divide("tp", "fn + tp")} AS tp_rate
FROM counts"""

CLASSIFICATION_METRICS = f"""
WITH {_COUNTS_CTE}
SELECT run_id, eval_set, tn + fp + fn + tp AS example_count, (tp + tn) / example_count AS accuracy_score,
    {safe_divide("tp", "tp + fp")} AS precision_score, {safe_divide("tp", "tp + fn")} AS recall_score, {F1} AS f1_score
FROM counts"""

METRICS_BY_SPLIT = f"""
WITH summary AS (
    SELECT * REPLACE (example_count::DOUBLE AS example_count) FROM ({CLASSIFICATION_METRICS})
    WHERE eval_set IN ('training', 'val')
)
SELECT run_id, eval_set || '_' || short_name AS metric_name, eval_set, short_name, metric_value
FROM summary UNPIVOT (
    metric_value FOR short_name IN (example_count, accuracy_score, precision_score, recall_score, f1_score)
)
UNION ALL SELECT run_id, 'loss', 'val', 'loss', 0 - f1_score FROM summary WHERE eval_set = 'val'"""

LOG_LOSS_BY_RUN = f"""
WITH {EVALUABLE_SCORES_CTE}
SELECT run_id, eval_set, count(*) AS example_count, {LOG_LOSS} AS log_loss,
    {count_if(f"{LIKELIHOOD} < 1e-15")} AS clipped_count
FROM judged GROUP BY ALL"""

CALIBRATION_CURVE = f"""
WITH {EVALUABLE_SCORES_CTE}
SELECT run_id, eval_set, len([k FOR k IN range(1, 10) IF k / 10 < probability])::INTEGER AS bin_no,
    count(*) AS row_count, avg(probability) AS mean_probability, avg((churn = 'Yes')::DOUBLE) AS churn_rate
FROM judged GROUP BY run_id, eval_set, bin_no"""

BUSINESS_VALUE = f"""
WITH {_COUNTS_CTE}
SELECT run_id, tn, fp, fn, tp, -500 * fp + 2000 * fn + 1500 * tp AS dollar_value,
    -500 * fp - 2000 * fn + 1500 * tp AS net_value
FROM counts WHERE eval_set = 'test'"""

METRICS_BY_SEGMENT = f"""
WITH {EVALUABLE_SCORES_CTE}, contracts AS (
    SELECT customer_id, contract FROM subscribers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id DESC) = 1
)
SELECT *, {F1} AS f1_score FROM (
    SELECT run_id, contract, {CONFUSION_COUNTS}
    FROM judged LEFT JOIN contracts USING (customer_id) WHERE eval_set = 'test' GROUP BY ALL
)"""

SCORE_DRIFT = f"""
WITH usable AS (
    SELECT *, len([k FOR k IN range(1, 10) IF k / 10 < probability]) AS bin_no
    FROM score_log WHERE eval_set IN ('val', 'live') AND probability BETWEEN 0 AND 1
), bins AS (
    SELECT run_id, {count_if("eval_set = 'live'")} + 0.5e0 AS live, {count_if("eval_set = 'val'")} + 0.5e0 AS val
    FROM usable GROUP BY run_id, bin_no
), shares AS (
    SELECT run_id, live / sum(live) OVER run AS p, val / sum(val) OVER run AS q
    FROM bins WINDOW run AS (PARTITION BY run_id)
)
SELECT run_id, {count_if("eval_set = 'val'")} AS val_rows, {count_if("eval_set = 'live'")} AS live_rows,
    {count_if("eval_set = 'val' AND probability > 0.5")} / val_rows AS val_flagged_share,
    {count_if("eval_set = 'live' AND probability > 0.5")} / live_rows AS live_flagged_share,
    (SELECT sum((p - q) * ln(p / q)) FROM shares WHERE shares.run_id = usable.run_id) AS psi
FROM usable GROUP BY run_id HAVING val_rows > 0 AND live_rows > 0"""

ROC_CURVE = f"""
WITH {_RANKED_CTE}, usable AS (FROM points WHERE positives > 0 AND negatives > 0)
SELECT run_id, eval_set, point_no, threshold, flagged_no / negatives AS fpr, flagged_yes / positives AS tpr
FROM usable
UNION ALL SELECT DISTINCT run_id, eval_set, 0, NULL, 0, 0 FROM usable"""

PR_CURVE = f"""
WITH {_RANKED_CTE}, usable AS (FROM points WHERE positives > 0)
SELECT run_id, eval_set, point_no, threshold, flagged_yes / (flagged_yes + flagged_no) AS precision_score,
    flagged_yes / positives AS recall_score
FROM usable
UNION ALL SELECT DISTINCT run_id, eval_set, 0, NULL, 1, 0 FROM usable"""

LIFT_CURVE = f"""
WITH {_RANKED_CTE}
SELECT run_id, eval_set, point_no, threshold,
    (flagged_yes + flagged_no) / (positives + negatives) AS flagged_share,
    flagged_yes / positives / flagged_share AS lift
FROM points WHERE positives > 0"""

# Uses the Mann-Whitney rank-sum formula, assigning tied scores their mean rank.
ROC_AUC = f"""
WITH {EVALUABLE_SCORES_CTE}, ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank
    FROM judged WINDOW upwards AS (PARTITION BY run_id, eval_set ORDER BY probability)
)
SELECT run_id, eval_set, {count_if("churn = 'Yes'")} AS positives, {count_if("churn = 'No'")} AS negatives,
    (sum(mean_rank) FILTER (churn = 'Yes') - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc
FROM ranked GROUP BY run_id, eval_set"""

AVERAGE_PRECISION = f"""
WITH {_RANKED_CTE}
SELECT run_id, eval_set, positives,
    avg(flagged_yes / (flagged_yes + flagged_no)) FILTER (churn = 'Yes') AS average_precision
FROM ranked GROUP BY ALL"""


def _net_value(is_predicted_positive: str) -> str:
    return f"""sum(CASE WHEN {is_predicted_positive} THEN CASE churn WHEN 'Yes' THEN 1500 ELSE -500 END
        WHEN churn = 'Yes' THEN -2000 WHEN churn = 'No' THEN 0 END)::BIGINT"""


BEST_THRESHOLD_BY_VALUE = f"""
WITH {_RANKED_CTE}, candidates AS (
    SELECT run_id, threshold, flagged_yes + flagged_no AS val_flagged,
        1500 * flagged_yes - 500 * flagged_no - 2000 * (positives - flagged_yes) AS val_value
    FROM points WHERE eval_set = 'val'
    UNION ALL SELECT DISTINCT run_id, NULL, 0, -2000 * positives FROM points WHERE eval_set = 'val'
), chosen AS (
    FROM candidates QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_value DESC, val_flagged) = 1
)
SELECT run_id, threshold, val_flagged, val_value, {_net_value("probability >= threshold")} AS test_value,
    {_net_value("probability > 0.5")} AS default_test_value
FROM chosen LEFT JOIN (FROM judged WHERE eval_set = 'test') USING (run_id) GROUP BY ALL"""

EVALUATION_REPORT = f"""
SELECT run_id, eval_set, coalesce(m.example_count, 0) AS example_count,
    logged - coalesce(m.example_count, 0) AS skipped_count,
    accuracy_score, precision_score, recall_score, f1_score, roc_auc, average_precision, log_loss
FROM (SELECT run_id, eval_set, count(*) AS logged FROM score_log GROUP BY ALL)
LEFT JOIN ({CLASSIFICATION_METRICS}) m USING (run_id, eval_set)
LEFT JOIN ({ROC_AUC}) USING (run_id, eval_set)
LEFT JOIN ({AVERAGE_PRECISION}) USING (run_id, eval_set)
LEFT JOIN ({LOG_LOSS_BY_RUN}) USING (run_id, eval_set)"""
