"""DuckDB SQL equivalents of the queries in ``queries.versions``."""

from churnmill.queries.common_sql import (
    CURRENT_ROWS_CTE,
    FEATURE_COLUMN_LIST,
    RECENT_CUSTOMERS_CTE,
    finite_or_null,
    listed,
    prepare_records_sql,
    union_all,
    count_if,
    text_cells,
)
from churnmill.schema import FEATURE_COLUMNS, NUMERIC_FEATURES, CATEGORICAL_FEATURES

PUBLISH_TABLE_VERSION = f"""
WITH history AS (
    SELECT table_version, churn, total_charges, NULL AS num_optional_services, false AS is_latest
    FROM training_versions
    UNION ALL
    SELECT (SELECT coalesce(max(table_version) + 1, 0) FROM training_versions),
        churn, total_charges, num_optional_services, true
    FROM ({prepare_records_sql("subscribers")})
)
SELECT table_version, count(*) AS row_count, {count_if("churn = 'Yes'")} AS churners,
    count(*) - count({finite_or_null("total_charges")}) AS missing_total_charges,
    sum(num_optional_services)::BIGINT AS optional_services, is_latest
FROM history GROUP BY ALL"""

TABLE_VERSION_SCAN = f"""
WITH last_two AS (SELECT DISTINCT table_version FROM training_versions ORDER BY 1 DESC LIMIT 2)
SELECT * REPLACE ({finite_or_null("monthly_charges")} AS monthly_charges, {finite_or_null("total_charges")} AS total_charges)
FROM (
    SELECT row_id, table_version, {FEATURE_COLUMN_LIST}, churn FROM training_versions
    WHERE split = 'train' AND table_version = (SELECT min(table_version) FROM last_two)
)"""

# Covers every lineage column except the digest, which is Spark-specific.
DATASET_LINEAGE_COUNTS = f"""
SELECT table_version, count(*) AS row_count, {count_if("split = 'train'")} AS train_rows,
    table_version = (SELECT max(table_version) FROM training_versions) AS is_latest,
    (SELECT count(*) FROM runs WHERE runs.table_version = t.table_version) AS run_count
FROM training_versions t GROUP BY table_version"""

_CHANGED_COLUMNS = listed(
    f"CASE WHEN earlier.{name} IS DISTINCT FROM later.{name} THEN '{name}' END"
    for name in (*FEATURE_COLUMNS, "churn", "split")
)

TABLE_VERSION_DIFF = f"""
WITH {RECENT_CUSTOMERS_CTE}, compared AS (
    SELECT customer_id,
        CASE WHEN earlier.age IS NULL THEN 'added' WHEN later.age IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
        CASE WHEN change_type = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
    FROM (FROM recent_customers WHERE age = 2) earlier
    FULL JOIN (FROM recent_customers WHERE age = 1) later USING (customer_id)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''"""

SPLIT_BALANCE = f"""
SELECT table_version, split, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY table_version) AS row_share,
    {count_if("churn IN ('Yes', 'No')")} AS labelled_count,
    {count_if("churn = 'Yes'")} / nullif(labelled_count, 0) AS churn_rate
FROM training_versions GROUP BY table_version, split"""

SPLIT_LEAKAGE = f"""
WITH {CURRENT_ROWS_CTE}, tested AS (
    SELECT DISTINCT customer_id FROM current_rows WHERE split = 'test' AND customer_id IS NOT NULL
), counts AS (
    SELECT table_version, (SELECT count(*) FROM tested) AS test_customers,
        count(DISTINCT customer_id) FILTER (split = 'train' AND customer_id IN (FROM tested)) AS leaked_customers
    FROM training_versions GROUP BY table_version
)
SELECT *, leaked_customers / nullif(test_customers, 0) AS leaked_share FROM counts"""

_UNPIVOTED_NUMERIC_VALUES = union_all(
    f"SELECT table_version, '{name}' AS column_name, {finite_or_null(f'{name}::DOUBLE')} AS amount FROM training_versions"
    for name in NUMERIC_FEATURES
)

FEATURE_DRIFT = f"""
WITH pairs AS (
    SELECT table_version AS new_version, lag(table_version) OVER (ORDER BY table_version) AS old_version
    FROM (SELECT DISTINCT table_version FROM training_versions) QUALIFY old_version IS NOT NULL
), numbers AS ({_UNPIVOTED_NUMERIC_VALUES}
), cuts AS (
    SELECT table_version AS old_version, column_name,
        [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT table_version, column_name, list(amount ORDER BY amount) AS sorted
          FROM numbers WHERE amount IS NOT NULL GROUP BY ALL)
), placed AS (
    SELECT new_version, old_version, column_name, table_version,
        CASE WHEN amount IS NOT NULL THEN coalesce(len([c FOR c IN cuts IF c < amount]), 0)::VARCHAR END AS bucket
    FROM numbers JOIN pairs ON table_version IN (new_version, old_version)
    LEFT JOIN cuts USING (old_version, column_name)
    UNION ALL
    SELECT new_version, old_version, column_name, table_version, category
    FROM ({text_cells("training_versions", "table_version", ("senior_citizen", *CATEGORICAL_FEATURES))})
    JOIN pairs ON table_version IN (new_version, old_version)
), buckets AS (
    SELECT new_version, old_version, column_name, bucket,
        {count_if("table_version = new_version")} + 0.5e0 AS new_rows,
        {count_if("table_version = old_version")} + 0.5e0 AS old_rows
    FROM placed GROUP BY ALL
), shares AS (
    SELECT *, new_rows / sum(new_rows) OVER pair AS p, old_rows / sum(old_rows) OVER pair AS q
    FROM buckets WINDOW pair AS (PARTITION BY new_version, column_name)
)
SELECT new_version AS table_version, column_name, old_version, count(*) AS bucket_count,
    sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL"""
