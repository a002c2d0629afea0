"""DuckDB SQL reference implementations of ``queries.profiling``."""

from churnmill.queries.common_sql import (
    decimal,
    finite_or_null,
    union_all,
    count_if,
    text_cells,
)
from churnmill.schema import CUSTOMER_COLUMNS, CATEGORICAL_FEATURES

_AMOUNT_EXPRESSIONS = {
    "senior_citizen": "senior_citizen::DOUBLE",
    "tenure": "tenure::DOUBLE",
    "monthly_charges": finite_or_null("monthly_charges"),
    "total_charges": decimal("total_charges"),
}

AMOUNTS_CTE = f"""amounts AS ({union_all(
    f"SELECT row_id, customer_id, churn, '{name}' AS measure, {value} AS amount FROM subscribers"
    for name, value in _AMOUNT_EXPRESSIONS.items()
)})"""

_QUARTILES = "quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.75) AS p75"

_OUTLIER_FENCES_CTE = f"""{AMOUNTS_CTE}, charges AS (
    FROM amounts WHERE measure LIKE '%charges' AND churn IS NOT NULL AND amount IS NOT NULL
), fenced AS (
    SELECT *, CASE WHEN amount < p25 - 1.5e0 * (p75 - p25) THEN 'low'
                   WHEN amount > p75 + 1.5e0 * (p75 - p25) THEN 'high' END AS side
    FROM charges JOIN (SELECT measure, churn, {_QUARTILES} FROM charges GROUP BY ALL) USING (measure, churn)
)"""


def _missing_counts_sql(name: str) -> str:
    is_missing = f"{name} IS NULL" + (
        f" OR isnan({name})" if name == "monthly_charges" else ""
    )
    is_missing_after_parse = (
        f"{decimal(name)} IS NULL" if name == "total_charges" else is_missing
    )
    return (
        f"SELECT '{name}' AS column_name, count(*) AS row_count, {count_if(is_missing)} AS missing_before, "
        f"{count_if(is_missing_after_parse)} AS missing_after FROM subscribers"
    )


def _density_sql(measure: str) -> str:
    return f"""
WITH {AMOUNTS_CTE}, charges AS (
    FROM amounts WHERE measure = '{measure}' AND churn IN ('Yes', 'No') AND amount IS NOT NULL
), classes AS (
    SELECT churn, stddev_samp(amount) * pow(count(*), -0.2) AS bandwidth, min(amount) AS low, max(amount) AS high
    FROM charges GROUP BY churn HAVING low < high
), grid AS (
    SELECT churn, i::INTEGER AS point_no, bandwidth,
        low - 3 * bandwidth + i * (high - low + 6 * bandwidth) / 199 AS grid_value
    FROM classes, range(200) AS points(i)
), curve AS (
    SELECT churn, point_no, bandwidth, grid_value,
        avg(exp(-pow((grid_value - amount) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM grid JOIN charges USING (churn) GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM curve"""


HEAD_ROWS = f"""
SELECT * REPLACE ({finite_or_null("monthly_charges")} AS monthly_charges) FROM subscribers ORDER BY row_id LIMIT 5"""

NULL_COUNTS = union_all(map(_missing_counts_sql, CUSTOMER_COLUMNS))

NUMERIC_SUMMARY = f"""
WITH {AMOUNTS_CTE}
SELECT column_name, count(amount) AS value_count, avg(amount) AS mean, stddev_samp(amount) AS std,
    min(amount) AS min_value, {_QUARTILES}, max(amount) AS max_value
FROM unnest({list(_AMOUNT_EXPRESSIONS)}) AS listed(column_name) LEFT JOIN amounts ON measure = column_name
GROUP BY column_name"""

VALUE_SHARES = f"""
SELECT column_name, category, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share,
    round(100 * row_share, 1) AS share_percent,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS frequency_rank
FROM ({text_cells("subscribers", "row_id", (*CATEGORICAL_FEATURES, "churn"))})
WHERE category IS NOT NULL GROUP BY column_name, category"""

CATEGORY_BY_CLASS = f"""
SELECT column_name, category, churn, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name, churn) AS share_in_class,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name, category) AS share_in_category
FROM ({text_cells("subscribers", "churn")})
WHERE category IS NOT NULL AND churn IS NOT NULL GROUP BY column_name, category, churn"""

BOX_STATS = f"""
WITH {_OUTLIER_FENCES_CTE}
SELECT measure, churn, count(*) AS value_count, p25, p50, p75,
    least(p25, min(amount) FILTER (side IS NULL)) AS lower_whisker,
    greatest(p75, max(amount) FILTER (side IS NULL)) AS upper_whisker,
    count(side) AS outlier_count
FROM fenced GROUP BY measure, churn, p25, p50, p75"""

BOX_OUTLIERS = f"""
WITH {_OUTLIER_FENCES_CTE} SELECT row_id, measure, customer_id, churn, amount, side FROM fenced WHERE side IS NOT NULL"""

DENSITY_BY_CLASS = _density_sql("monthly_charges")
TOTAL_CHARGES_DENSITY = _density_sql("total_charges")

EXPLORE_RAW_TABLE = f"""
WITH {AMOUNTS_CTE}, summary AS (
    SELECT column_name, value_count::DOUBLE AS count, mean, std, min_value AS min, p25, p50, p75, max_value AS max
    FROM ({NUMERIC_SUMMARY})
), quartiles AS (
    SELECT measure, churn, {_QUARTILES}
    FROM (FROM unnest(['monthly_charges', 'total_charges']) AS m(measure), unnest(['Yes', 'No']) AS c(churn))
    LEFT JOIN amounts USING (measure, churn) GROUP BY ALL
)
SELECT 'missing' AS section, column_name, 'all' AS churn, 'count' AS item, missing_before::DOUBLE AS amount
FROM ({NULL_COUNTS})
UNION ALL SELECT 'summary', column_name, 'all', item, amount
FROM summary UNPIVOT INCLUDE NULLS (amount FOR item IN (count, mean, std, min, p25, p50, p75, max))
UNION ALL SELECT 'values', column_name, 'all', category, row_count
FROM ({VALUE_SHARES}) WHERE column_name IN ('internet_service', 'churn')
UNION ALL SELECT 'by_class', column_name, churn, category, row_count
FROM ({CATEGORY_BY_CLASS}) WHERE column_name IN ('contract', 'paperless_billing') AND churn IN ('Yes', 'No')
UNION ALL SELECT 'by_class', measure, churn, item, amount
FROM quartiles UNPIVOT INCLUDE NULLS (amount FOR item IN (p25, p50, p75))"""
