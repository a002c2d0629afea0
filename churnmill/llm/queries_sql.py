"""DuckDB reference implementations of selected corpus queries, written for clarity rather than scale."""

ARCHIVED_PAGES = r"""
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS html, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
           sha1(coalesce(html, '')) AS digest
    FROM pages
)
SELECT page_id,
       strlen(html) AS payload_bytes,
       -- Five hexadecimal digits make four of base32.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(digest, n // 4 * 5 + 1, 5))::BIGINT >> (15 - 5 * (n % 4))) % 32
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to,
       array_to_string([
           if(regexp_matches(letter, '[\pZ\x00-\x1f\x7f\x85]'), url_encode(letter), letter)
           FOR letter IN string_split(url, '')
       ], '') AS url
FROM payloads
"""

# Lowercase ASCII letters only.
_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWERCASE_TEXT = _LOWER_TEMPLATE.format("coalesce(text, '')")
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_NORMALIZED_WORDS = r"""regexp_extract_all(
    lower(nfc_normalize(coalesce(text, ''))), '[^\x20\x09-\x0D[:punct:]\xA0-\xBF\x{2000}-\x{206F}\x{3000}-\x{3030}]+'
)"""


def _runs(table: str, key: str, width: str) -> str:
    """Build SQL for the ``width``-word n-gram (``run``) at each ``start`` in ``words``, truncated at the end."""
    return f"""
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY {key} ORDER BY start ROWS BETWEEN CURRENT ROW AND {width} - 1 FOLLOWING
        ) AS run
        FROM (
            SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word,
                   generate_subscripts(words, 1) AS start
            FROM {table}
        )
    """


BENCHMARK_LEAKS = f"""
WITH items AS MATERIALIZED (
    SELECT row_number() OVER () AS item, item_id, {_NORMALIZED_WORDS} AS words
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), wanted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS size
    FROM (
        SELECT DISTINCT item, item_id, run FROM ({_runs("items", "item", "5")})
        WHERE start <= greatest(n_words - 4, 1)
    )
), texts AS (
    SELECT doc_id, width, {_NORMALIZED_WORDS} AS words
    FROM documents, (SELECT DISTINCT least(len(words), 5) AS width FROM items WHERE len(words) > 0)
), present AS (
    SELECT DISTINCT doc_id, run FROM ({_runs("texts", "doc_id, width", "width")})
), matches AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM present JOIN wanted USING (run)
    GROUP BY doc_id, item, item_id, size HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, coalesce(max(containment), 0) AS containment,
       count(containment) AS n_items, first(item_id ORDER BY matches.containment DESC, item_id) AS item_id
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, start, run FROM ({_runs("(SELECT doc_id, words FROM texts)", "doc_id", "8")})
    WHERE start <= n_words - 7
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, host, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR n_symbols > 0.25 * n_words OR n_dup_lines > 0.7::DOUBLE * len(lines)
               OR len(regexp_extract_all(text, '[A-Z]')) > 0.6::DOUBLE * word_chars AS failed
    FROM texts LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS n, sum(failed::INT) AS failures FROM measured WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT avg(failures / n) AS mean, avg(1 / n) AS noise, var_pop(failures / n) AS variance,
           greatest(variance / (mean * (1 - mean)) - noise, sqrt(2 * sum((1 - 1 / n) / n / n)) / count(*)) AS excess,
           if(variance > 0 AND noise < 1, least(excess / (1 - noise), 1), 0) AS spread
    FROM hosts
), rates AS (
    SELECT host, (spread * failures + (1 - spread) * mean) / (spread * n + 1 - spread) AS host_failure_rate
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT coalesce(host_failure_rate > 0.6, false) AS kept, failed, measured.host,
       host_failure_rate, coalesce(host_failure_rate > 0.6, false) AS host_rejected
FROM measured LEFT JOIN rates USING (host)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, run AS shingle FROM ({_runs("texts", "doc_id", "4")})
    WHERE start <= greatest(n_words - 3, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reachable(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT partner, origin FROM reachable JOIN links USING (doc_id) WHERE origin < partner
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(origin) AS component_id
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

# Covers only the rule-derived columns; ``rule_verdict`` is null where the result falls back to host reputation.
URL_RULE_MATCHES = f"""
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), located AS (
    SELECT page_id, {_LOWER_TEMPLATE.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict AS rule_verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
