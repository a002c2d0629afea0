"""DuckDB SQL reference implementations of ``queries.scoring``."""

from churnmill.operators.encoding import CHURN_ROLES
from churnmill.queries.common_sql import (
    ADD_ON_COUNT,
    ALIASES_CTE,
    CHAMPION_MODEL_CTE,
    CONFUSION_COUNTS,
    CURRENT_ROWS_CTE,
    F1,
    LIKELIHOOD,
    LOG_LOSS,
    PREDICTION,
    RECENT_CUSTOMERS_CTE,
    SCORED_CTE,
    finite_or_null,
    listed,
    prepare_records_sql,
    safe_divide,
    union_all,
    count_if,
)
from churnmill.schema import (
    CHARGE_COLUMNS,
    CUSTOMER_COLUMNS,
    FEATURE_COLUMNS,
    PRODUCTION_MODEL,
)

_TABLE_COLUMNS = (
    "row_id",
    "table_version",
    *CUSTOMER_COLUMNS,
    "split",
    "num_optional_services",
)
_COLUMN_PROFILES = union_all(
    f"SELECT '{name}' AS input_name, typeof(any_value({name})) AS stored_type, "
    f"count(*) - count({finite_or_null(name) if name in CHARGE_COLUMNS else name}) AS missing_values FROM current_rows"
    for name in _TABLE_COLUMNS
)

MODEL_SIGNATURE_CHECK = f"""
WITH {CURRENT_ROWS_CTE}, checked AS (
    SELECT run_id, input_name, input_type,
        CASE stored_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(stored_type) END AS table_type,
        CASE WHEN table_type IS NULL THEN 'missing'
            WHEN table_type = input_type OR (table_type = 'int' AND input_type IN ('bigint', 'double')) THEN 'ok'
            ELSE 'mismatch' END AS check_result,
        missing_values
    FROM (SELECT run_id, unnest(inputs, recursive := true) FROM saved_models)
    LEFT JOIN ({_COLUMN_PROFILES}) USING (input_name)
)
SELECT *, bool_and(check_result = 'ok') OVER (PARTITION BY run_id) AS can_score FROM checked"""

SCORE_WITH_CHAMPION = f"""
WITH RECURSIVE {CURRENT_ROWS_CTE}, {CHAMPION_MODEL_CTE}, records AS (SELECT row_id AS id, * FROM current_rows), {SCORED_CTE}
SELECT row_id, customer_id, split, churn, model_version, probability, {PREDICTION} AS predictions
FROM scored JOIN models USING (run_id)
WHERE run_id NOT IN (SELECT run_id FROM ({MODEL_SIGNATURE_CHECK}) WHERE NOT can_score)"""

REFRESH_PREDICTIONS = f"""
WITH RECURSIVE {RECENT_CUSTOMERS_CTE}, {CHAMPION_MODEL_CTE}, records AS (
    SELECT row_id AS id, *, {ADD_ON_COUNT} AS num_optional_services FROM recent_customers WHERE age = 1
), {SCORED_CTE}
SELECT customer_id,
    CASE WHEN earlier.age IS NULL THEN 'inserted'
        WHEN {" OR ".join(f"earlier.{name} IS DISTINCT FROM scored.{name}" for name in FEATURE_COLUMNS)}
        THEN 'rescored' ELSE 'kept' END AS refresh_action,
    probability, {PREDICTION} AS predictions
FROM scored LEFT JOIN (FROM recent_customers WHERE age = 2) earlier USING (customer_id)"""

CHURN_DASHBOARD = f"""
WITH RECURSIVE {CHAMPION_MODEL_CTE}, records AS (SELECT row_id AS id, * FROM ({prepare_records_sql("subscribers")})), {SCORED_CTE}
SELECT contract, internet_service, count(*) AS row_count, {count_if("probability > 0.5")} AS predicted_churners,
    avg(probability) AS mean_probability, coalesce(sum(probability * monthly_charges), 0) AS charges_at_risk
FROM scored GROUP BY ALL"""

COMPARE_MODEL_VALUE = f"""
WITH RECURSIVE {CURRENT_ROWS_CTE}, {ALIASES_CTE}, sides AS (
    SELECT model_alias, model_version, run_id FROM unnest(['Challenger', 'Champion']) AS listed(model_alias)
    LEFT JOIN (FROM aliases WHERE model_name = '{PRODUCTION_MODEL}') USING (model_alias)
), models AS (FROM saved_models SEMI JOIN sides USING (run_id)
), records AS (SELECT row_id AS id, * FROM current_rows WHERE split = 'test' AND churn IN ('Yes', 'No')), {SCORED_CTE}
SELECT *, -500 * fp + 2000 * fn + 1500 * tp AS dollar_value
FROM (SELECT model_alias, model_version, {CONFUSION_COUNTS} FROM sides LEFT JOIN scored USING (run_id) GROUP BY ALL)"""

BACKTEST_SAVED_MODELS = f"""
WITH RECURSIVE models AS (FROM saved_models), records AS (
    SELECT row_id AS id, *, {ADD_ON_COUNT} AS num_optional_services FROM training_versions
    WHERE split = 'test' AND churn IN ('Yes', 'No')
), {SCORED_CTE}
SELECT * EXCLUDE (log_loss), {F1} AS f1_score, log_loss
FROM (SELECT run_id, table_version, {CONFUSION_COUNTS}, {LOG_LOSS} AS log_loss FROM scored GROUP BY ALL)"""

BOOSTING_LOSS_CURVE = f"""
WITH RECURSIVE {CURRENT_ROWS_CTE}, {CHAMPION_MODEL_CTE}, records AS (
    SELECT row_id AS id, * FROM current_rows WHERE churn IN ('Yes', 'No')
), {SCORED_CTE}, steps AS (
    SELECT id, 0 AS tree_count, base_margin AS step FROM records, models
    UNION ALL SELECT id, tree_no + 1, leaf_value FROM leaves
), stages AS (
    SELECT id, tree_count, 1 / (1 + exp(-sum(step) OVER (PARTITION BY id ORDER BY tree_count))) AS probability
    FROM steps
)
SELECT split, tree_count, count(*) AS example_count, {LOG_LOSS} AS log_loss
FROM stages JOIN records USING (id) GROUP BY ALL"""

_ABLATED_COLUMNS = listed(
    f"CASE WHEN blanked <> '{name}' THEN {name} END AS {name}"
    for name in CHURN_ROLES.columns
)
_ROW_LOG_LOSS = f"-ln(greatest({LIKELIHOOD}, 1e-15))"

INPUT_RELIANCE = f"""
WITH RECURSIVE {CURRENT_ROWS_CTE}, {CHAMPION_MODEL_CTE}, records AS (
    SELECT row_id || blanked AS id, * REPLACE ({_ABLATED_COLUMNS})
    FROM current_rows, unnest({["", *CHURN_ROLES.columns]}) AS variants(blanked)
    WHERE split = 'test' AND churn IN ('Yes', 'No')
), {SCORED_CTE}, outcomes AS (SELECT row_id, blanked, {_ROW_LOG_LOSS} AS loss, probability > 0.5 AS flagged FROM scored)
SELECT v.blanked AS input_name, count(*) AS example_count, avg(v.loss) AS log_loss,
    avg(v.loss - intact.loss) AS log_loss_increase, {count_if("v.flagged <> intact.flagged")} AS changed_decisions
FROM outcomes v JOIN outcomes intact USING (row_id) WHERE v.blanked <> '' AND intact.blanked = '' GROUP BY ALL"""

CHALLENGER_SIGNIFICANCE = f"""
WITH RECURSIVE {CURRENT_ROWS_CTE}, {ALIASES_CTE}, sides AS (
    SELECT model_alias, run_id FROM aliases SEMI JOIN saved_models USING (run_id)
    WHERE model_name = '{PRODUCTION_MODEL}' AND model_alias IN ('Challenger', 'Champion')
), models AS (FROM saved_models SEMI JOIN sides USING (run_id)
), records AS (SELECT row_id AS id, * FROM current_rows WHERE split = 'test' AND churn IN ('Yes', 'No')
), {SCORED_CTE}, paired AS (
    SELECT id, bool_or({PREDICTION} = churn) FILTER (model_alias = 'Challenger') AS a,
        bool_or({PREDICTION} = churn) FILTER (model_alias = 'Champion') AS b
    FROM scored JOIN sides USING (run_id) GROUP BY id
)
SELECT {count_if("a AND b")} AS both_right, {count_if("a AND NOT b")} AS only_challenger_right,
    {count_if("NOT a AND b")} AS only_champion_right, {count_if("NOT a AND NOT b")} AS both_wrong,
    {safe_divide("only_challenger_right - only_champion_right", "sqrt(only_challenger_right + only_champion_right)")}
        AS z_score,
    abs(z_score) > 1.96 AS is_significant
FROM paired HAVING (SELECT count(*) FROM sides) = 2"""
