"""DuckDB reference SQL for ``queries.features``."""

from churnmill.operators.encoding import CHURN_ROLES
from churnmill.queries.common_sql import (
    CURRENT_ROWS_CTE,
    decimal,
    finite_or_null,
    listed,
    prepare_records_sql,
    union_all,
    text_cells,
)

_UNPIVOTED_NUMERICS = union_all(
    f"SELECT row_id, split, '{name}' AS column_name, {finite_or_null(f'{name}::DOUBLE')} AS amount FROM current_rows"
    for name in CHURN_ROLES.numeric
)

_ENCODER_STATE_CTE = f"""{CURRENT_ROWS_CTE}, text_cells AS (
    {text_cells("current_rows", "row_id, split", (*CHURN_ROLES.binary, *CHURN_ROLES.categorical))}
), number_cells AS (
    {_UNPIVOTED_NUMERICS}
), means AS (
    SELECT column_name, coalesce(avg(amount), 0) AS mean
    FROM unnest({list(CHURN_ROLES.numeric)}) AS listed(column_name)
    LEFT JOIN (FROM number_cells WHERE split = 'train') USING (column_name) GROUP BY ALL
), scales AS (
    SELECT column_name, mean,
        CASE WHEN min(amount) < max(amount) THEN stddev_pop(coalesce(amount, mean)) ELSE 1 END AS scale
    FROM means LEFT JOIN (FROM number_cells WHERE split = 'train') USING (column_name) GROUP BY column_name, mean
), categories AS (
    SELECT CASE WHEN column_name IN {CHURN_ROLES.binary} THEN 'binary' ELSE 'categorical' END AS block, *
    FROM (SELECT DISTINCT column_name, category FROM text_cells WHERE split = 'train')
    QUALIFY block = 'categorical' OR row_number() OVER (PARTITION BY column_name ORDER BY category NULLS LAST) > 1
), state AS (
    SELECT (row_number() OVER (ORDER BY list_position({CHURN_ROLES.columns}, column_name), category NULLS LAST)
        - 1)::INTEGER AS feature_no, *
    FROM (FROM categories UNION ALL BY NAME SELECT 'numeric' AS block, * FROM scales)
), encoded AS (
    SELECT row_id, feature_no, block, column_name, NULL AS filled,
        (c.category IS NOT DISTINCT FROM s.category)::DOUBLE AS entry
    FROM text_cells c JOIN state s USING (column_name)
    UNION ALL
    SELECT row_id, feature_no, block, column_name, coalesce(amount, mean), coalesce((amount - mean) / scale, 0)
    FROM number_cells JOIN state USING (column_name)
)"""


def _indicators(block: str) -> str:
    return f"coalesce(list(entry::INTEGER ORDER BY feature_no) FILTER (block = '{block}'), []) AS indicators"


COERCE_NUMERIC = f"""
SELECT row_id, number AS total_charges,
    CASE WHEN number IS NOT NULL THEN 'number' WHEN text IS NULL THEN 'absent'
        WHEN regexp_full_match(text, ' *') THEN 'blank' ELSE 'junk' END AS outcome
FROM (SELECT row_id, total_charges AS text, {decimal("total_charges")} AS number FROM subscribers)"""

FEATURE_TABLE = prepare_records_sql("subscribers")

ENCODE_BINARY = f"WITH {_ENCODER_STATE_CTE} SELECT row_id, {_indicators('binary')} FROM encoded GROUP BY row_id"

ENCODE_ONE_HOT = f"""
WITH {_ENCODER_STATE_CTE}
SELECT row_id, {_indicators("categorical")},
    (10 - count(*) FILTER (block = 'categorical' AND entry = 1))::INTEGER AS unseen_count
FROM encoded GROUP BY row_id"""

IMPUTE_AND_STANDARDIZE = f"""
WITH {_ENCODER_STATE_CTE}
SELECT row_id, {listed(
    f"max(filled) FILTER (column_name = '{name}') AS {name}_filled, "
    f"max(entry) FILTER (column_name = '{name}') AS {name}_z"
    for name in CHURN_ROLES.numeric
)}
FROM encoded GROUP BY row_id"""

ASSEMBLE_FEATURES = f"""
WITH {_ENCODER_STATE_CTE} SELECT row_id, list(entry ORDER BY feature_no) AS features FROM encoded GROUP BY row_id"""

FIT_PREPROCESSOR = f"WITH {_ENCODER_STATE_CTE} SELECT feature_no, block, column_name, category, mean, scale FROM state"

ENCODE_LABEL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT row_id, churn, CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn_label,
    CASE WHEN churn IN ('Yes', 'No') THEN 'ok' WHEN churn IS NULL THEN 'missing' ELSE 'invalid' END AS label_status,
    CASE WHEN churn IN ('Yes', 'No') THEN churn END AS decoded
FROM current_rows"""

UNSEEN_CATEGORIES = f"""
WITH {CURRENT_ROWS_CTE}
SELECT column_name, category, count(DISTINCT event_id) AS event_count,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ({text_cells("subscriber_feed", "event_id, event_time")})
ANTI JOIN (FROM ({text_cells("current_rows", "split")}) WHERE split = 'train') USING (column_name, category)
WHERE category IS NOT NULL GROUP BY ALL"""
