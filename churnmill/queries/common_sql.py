"""Shared DuckDB SQL fragments. Constants ending in ``_CTE`` are common table expressions for ``WITH`` clauses."""

from collections.abc import Iterable

from churnmill.schema import (
    ADD_ON_COLUMNS,
    CUSTOMER_COLUMNS,
    FEATURE_COLUMNS,
    PRODUCTION_MODEL,
    CATEGORICAL_FEATURES,
)


def listed(names: Iterable[str]) -> str:
    """Join names into a comma-separated list."""
    return ", ".join(names)


def union_all(statements: Iterable[str]) -> str:
    """Combine statements with ``UNION ALL``."""
    return "\n    UNION ALL ".join(statements)


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of ``expr`` with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def decimal(text: str) -> str:
    """Return SQL that parses ``text`` as a finite ASCII decimal, or yields null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = finite_or_null(f"TRY_CAST(trim({text}, ' ') AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {cast_expr} END"


def integer(text: str, dtype: str = "INTEGER") -> str:
    """Return SQL that parses ``text`` as an ASCII integer of type ``dtype``, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({text}, ' ') AS {dtype}) END"


def count_if(condition: str) -> str:
    """Return SQL that counts the rows matching ``condition``."""
    return f"count(*) FILTER ({condition})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 if the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)::DOUBLE"


def prepare_records_sql(relation: str) -> str:
    """Build a query that cleans raw customer records and derives the add-on count."""
    return f"""
    SELECT * REPLACE (
        CASE senior_citizen WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS senior_citizen,
        {finite_or_null("monthly_charges")} AS monthly_charges,
        {decimal("total_charges")} AS total_charges
    ), {ADD_ON_COUNT} AS num_optional_services
    FROM {relation}"""


def text_cells(
    relation: str, id_columns: str, columns: Iterable[str] = CATEGORICAL_FEATURES
) -> str:
    """Build a query that unpivots string columns to one row per input row and column, keeping nulls."""
    return union_all(
        f"SELECT {id_columns}, '{c}' AS column_name, {c} AS category FROM {relation}"
        for c in columns
    )


CUSTOMER_COLUMN_LIST = listed(CUSTOMER_COLUMNS)
FEATURE_COLUMN_LIST = listed(FEATURE_COLUMNS)
ADD_ON_COUNT = (
    "("
    + " + ".join(
        f"({name} IS NOT DISTINCT FROM 'Yes')::BIGINT" for name in ADD_ON_COLUMNS
    )
    + ")"
)

IS_EVALUABLE = "churn IN ('Yes', 'No') AND probability BETWEEN 0 AND 1"
CONFUSION_COUNTS = f"""
    {count_if("churn = 'No' AND probability <= 0.5")} AS tn, {count_if("churn = 'No' AND probability > 0.5")} AS fp,
    {count_if("churn = 'Yes' AND probability <= 0.5")} AS fn, {count_if("churn = 'Yes' AND probability > 0.5")} AS tp"""
F1 = safe_divide("2 * tp", "2 * tp + fp + fn")
LIKELIHOOD = "CASE churn WHEN 'Yes' THEN probability ELSE 1 - probability END"
LOG_LOSS = f"avg(-ln(greatest({LIKELIHOOD}, 1e-15)))"
PREDICTION = "CASE WHEN probability > 0.5 THEN 'Yes' ELSE 'No' END"

EVALUABLE_SCORES_CTE = f"judged AS (SELECT * FROM score_log WHERE {IS_EVALUABLE})"

CURRENT_ROWS_CTE = f"""current_rows AS (
    SELECT *, {ADD_ON_COUNT} AS num_optional_services FROM training_versions
    WHERE table_version = (SELECT max(table_version) FROM training_versions)
)"""

# The latest (age 1) and previous (age 2) table versions, each deduplicated to the highest row_id per customer.
RECENT_CUSTOMERS_CTE = f"""recent_customers AS (
    SELECT * REPLACE ({finite_or_null("monthly_charges")} AS monthly_charges, {finite_or_null("total_charges")} AS total_charges)
    FROM (SELECT *, dense_rank() OVER (ORDER BY table_version DESC) AS age FROM training_versions)
    WHERE age <= 2 AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY age, customer_id ORDER BY row_id DESC) = 1
)"""

LATEST_METRICS_CTE = """last_metrics AS (
    SELECT run_id, metric_name, metric_value FROM run_metrics WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_name ORDER BY logged_at DESC, metric_value DESC) = 1
), run_f1 AS (
    SELECT run_id, metric_value AS val_f1 FROM last_metrics WHERE metric_name = 'val_f1_score'
)"""

ALIASES_CTE = """aliases AS (
    SELECT model_name, model_alias, model_version, event_seq, set_at,
        v.created_at IS NOT NULL AS version_exists, v.run_id, v.description
    FROM alias_events LEFT JOIN model_versions v USING (model_name, model_version)
    QUALIFY row_number() OVER (PARTITION BY model_name, model_alias ORDER BY event_seq DESC) = 1
)"""

CHAMPION_MODEL_CTE = f"""{ALIASES_CTE}, models AS (
    SELECT s.*, a.model_version FROM saved_models s JOIN aliases a USING (run_id)
    WHERE a.model_name = '{PRODUCTION_MODEL}' AND a.model_alias = 'Champion'
)"""

_NUMERIC_SPLIT_INPUT = "CASE n.input_name {} END".format(
    " ".join(
        f"WHEN '{name}' THEN r.{name}::DOUBLE"
        for name in (
            "tenure",
            "monthly_charges",
            "total_charges",
            "num_optional_services",
        )
    )
)
_CATEGORICAL_SPLIT_INPUT = "CASE n.input_name {} END".format(
    " ".join(
        f"WHEN '{name}' THEN r.{name}"
        for name in ("senior_citizen", *CATEGORICAL_FEATURES)
    )
)

# Scores each row of `records`, keyed by `id`, by traversing every tree in `models`. Requires WITH RECURSIVE.
SCORED_CTE = f"""nodes AS MATERIALIZED (
    SELECT n.*, i.fill_value
    FROM (SELECT run_id, unnest(nodes, recursive := true) FROM models) n
    LEFT JOIN (SELECT run_id, unnest(inputs, recursive := true) FROM models) i USING (run_id, input_name)
), walk AS (
    SELECT id, run_id, tree_no, node_no FROM records, nodes WHERE node_no = 0
    UNION ALL
    SELECT id, run_id, tree_no,
        CASE WHEN coalesce({finite_or_null(f"({_NUMERIC_SPLIT_INPUT})")}, n.fill_value) <= n.threshold
            OR {_CATEGORICAL_SPLIT_INPUT} = n.category THEN n.yes_node ELSE n.no_node END
    FROM walk JOIN nodes n USING (run_id, tree_no, node_no) JOIN records r USING (id)
    WHERE n.leaf_value IS NULL
), leaves AS (
    SELECT id, run_id, tree_no, leaf_value FROM walk JOIN nodes USING (run_id, tree_no, node_no)
    WHERE leaf_value IS NOT NULL
), scored AS (
    SELECT r.*, m.run_id, 1 / (1 + exp(-(m.base_margin + coalesce(t.total, 0)))) AS probability
    FROM records r CROSS JOIN models m
    LEFT JOIN (SELECT id, run_id, sum(leaf_value) AS total FROM leaves GROUP BY ALL) t
        ON t.id = r.id AND t.run_id = m.run_id
)"""
