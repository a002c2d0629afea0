"""DuckDB SQL reference implementations of ``queries.ingestion``."""

from churnmill.queries.common_sql import (
    CUSTOMER_COLUMN_LIST,
    decimal,
    finite_or_null,
    integer,
    listed,
    prepare_records_sql,
    union_all,
)
from churnmill.schema import CUSTOMER_COLUMNS

_PARSERS = {"senior_citizen": integer, "tenure": integer, "monthly_charges": decimal}
_FIELDS = {
    name: f"nullif(fields[{position}], '')"
    for position, name in enumerate(CUSTOMER_COLUMNS, 1)
}
_TYPED_FIELDS = {
    name: _PARSERS.get(name, str)(field) for name, field in _FIELDS.items()
}

_SPLIT_FIELDS = """[
        CASE WHEN regexp_full_match(field, '"([^"]|"")*"')
            THEN replace(field[2:-2], '""', '"') ELSE regexp_replace(field, '^"', '') END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ]"""

SPLIT_LINES_CTE = f"""split_lines AS (
    SELECT *, {_SPLIT_FIELDS} AS fields
    FROM extract_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)"""

RECORDS_CTE = f"""{SPLIT_LINES_CTE}, records AS (
    SELECT file_name, {listed(f"{value} AS {name}" for name, value in _TYPED_FIELDS.items())} FROM split_lines
)"""

CSV_INGEST = f"WITH {RECORDS_CTE} SELECT {CUSTOMER_COLUMN_LIST} FROM records"

_LINE_WITHOUT_BOM = r"regexp_replace(line_text, '^\x{FEFF}', '')"

_LINES_WITH_HEADER_CTE = f"""first_lines AS (
    SELECT file_name, arg_min({_LINE_WITHOUT_BOM}, line_id) AS line_text FROM extract_lines WHERE line_no = 1 GROUP BY file_name
), headers AS MATERIALIZED (
    SELECT file_name, line_text AS header, [lower(trim(name, ' ')) FOR name IN {_SPLIT_FIELDS}] AS names
    FROM first_lines
), headed_lines AS MATERIALIZED (
    SELECT line_id, names, {_SPLIT_FIELDS} AS fields
    FROM extract_lines JOIN headers USING (file_name) WHERE trim(line_text, ' ') <> '' AND {_LINE_WITHOUT_BOM} <> header
)"""


def _named(name_expr: str) -> str:
    return f"nullif(fields[list_position(names, {name_expr})], '')"


CSV_INGEST_BY_HEADER = f"""
WITH {_LINES_WITH_HEADER_CTE}, named AS (
    SELECT column_name, count(*) AS file_count
    FROM (SELECT unnest(list_distinct(names)) AS column_name FROM headers) WHERE column_name <> '' GROUP BY column_name
), cells AS MATERIALIZED (
    SELECT named.*, line_id, {_named("column_name")} AS field FROM named LEFT JOIN headed_lines ON true
), counted AS (
    SELECT column_name, file_count, count(line_id) AS row_count, count(field) AS filled_count,
        CASE count(field)
            WHEN 0 THEN ('string', 0)
            WHEN count({integer("field")}) THEN ('int', count(DISTINCT {integer("field")}))
            WHEN count({integer("field", "BIGINT")}) THEN ('bigint', count(DISTINCT {integer("field", "BIGINT")}))
            WHEN count({decimal("field")}) THEN ('double', count(DISTINCT {decimal("field")}))
            ELSE ('string', count(DISTINCT field)) END AS inferred
    FROM cells GROUP BY column_name, file_count
)
SELECT column_name, inferred[1] AS data_type, file_count, row_count, filled_count, inferred[2] AS distinct_count
FROM counted"""

# The training table produced by header-based ingestion, excluding the random split.
PREPARED_BY_HEADER = f"""
WITH {_LINES_WITH_HEADER_CTE}, records AS (
    SELECT line_id, {listed(f"{_PARSERS.get(name, str)(_named(repr(name)))} AS {name}" for name in CUSTOMER_COLUMNS)}
    FROM headed_lines
) {prepare_records_sql("records")}"""

CSV_INFER_TYPES = f"""
WITH {SPLIT_LINES_CTE}, file_columns AS (
    SELECT * FROM (SELECT DISTINCT file_name FROM extract_lines),
        ({union_all(f"SELECT {position} AS column_no, '{name}' AS column_name" for position, name in enumerate(CUSTOMER_COLUMNS, 1))})
), cells AS (
    SELECT file_name, column_no, column_name, nullif(fields[column_no], '') AS field
    FROM file_columns LEFT JOIN split_lines USING (file_name)
)
SELECT file_name, column_no, column_name, count(field) AS filled_count,
    CASE count(field)
        WHEN 0 THEN 'string'
        WHEN count({integer("field")}) THEN 'int'
        WHEN count({integer("field", "BIGINT")}) THEN 'bigint'
        WHEN count({decimal("field")}) THEN 'double'
        ELSE 'string' END AS inferred_type
FROM cells GROUP BY ALL"""

EXTRACT_QUARANTINE = f"""
WITH {SPLIT_LINES_CTE}, checked AS (
    SELECT line_id, file_name, line_no, line_text, CASE
        WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'broken_quoting'
        WHEN line_text = '{",".join(CUSTOMER_COLUMNS)}' THEN 'repeated_header'
        WHEN len(fields) < 21 THEN 'too_few_fields'
        WHEN len(fields) > 21 THEN 'too_many_fields'
        WHEN {" OR ".join(f"({_FIELDS[name]} IS NOT NULL AND {_TYPED_FIELDS[name]} IS NULL)" for name in _PARSERS)}
            THEN 'bad_number'
        WHEN fields[1] = '' THEN 'no_customer_id' END AS reason
    FROM split_lines
)
SELECT * FROM checked WHERE reason IS NOT NULL"""

MERGE_SUBSCRIBER_FEED = f"""
WITH landed AS (
    SELECT * FROM subscribers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id DESC) = 1
), fed AS (
    SELECT * FROM subscriber_feed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_time DESC, event_id DESC) = 1
), merged AS (
    SELECT {CUSTOMER_COLUMN_LIST}, 'kept' AS merge_action, NULL::BIGINT AS event_id FROM landed ANTI JOIN fed USING (customer_id)
    UNION ALL SELECT {CUSTOMER_COLUMN_LIST}, 'updated', event_id FROM fed SEMI JOIN landed USING (customer_id)
    UNION ALL SELECT {CUSTOMER_COLUMN_LIST}, 'inserted', event_id FROM fed ANTI JOIN landed USING (customer_id)
)
SELECT * REPLACE ({finite_or_null("monthly_charges")} AS monthly_charges) FROM merged"""

# The source and payment method of each customer's latest record. The split is omitted because it is random.
REFRESHED_SOURCES = f"""
WITH {SPLIT_LINES_CTE},
candidates AS (
    SELECT customer_id, payment_method, 'feed' AS source, 3 AS precedence,
        row_number() OVER (ORDER BY event_time, event_id) AS arrival
    FROM subscriber_feed
    UNION ALL
    SELECT nullif(fields[1], ''), nullif(fields[18], ''), 'extract', 2,
        row_number() OVER (ORDER BY file_name, line_no, line_id)
    FROM split_lines
    UNION ALL
    SELECT customer_id, payment_method, 'raw', 1, row_id FROM subscribers
)
SELECT customer_id, payment_method, source
FROM candidates
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY precedence DESC, arrival DESC) = 1
"""
