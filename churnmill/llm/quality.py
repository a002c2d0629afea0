"""Rule-based quality filters for documents and their source hosts, implemented entirely in Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from churnmill.llm.scratch import Scratch
from churnmill.session import materialize, materialize_as_table

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
_WINDOW_SIZE = 8


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The last applies to a host's smoothed failure rate; a document must meet all the others."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.7
    max_capital_share: float = 0.6
    max_host_failure_rate: float = 0.6


def evaluate_documents(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each document's quality metrics, rule results, host evaluation and ``kept`` flag.

    - ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols``: the number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once in the text.
    - ``base_failed``: the text is too short or too repetitive. ``failed``: ``base_failed``, or too many symbols,
      duplicate lines or uppercase letters.
    - ``host_failure_rate`` and ``host_rejected``: see ``evaluate_hosts``.
    - ``kept``: the base rules pass and the host is not rejected. The other rules only affect the host's rate.

    Null text has no words and fails. Texts are measured in full regardless of length. A row with a null host is
    evaluated on its own. IDs may be null or duplicated; every row is returned and counts towards its host's rate.
    Empty input produces empty output. Other columns are not read, regardless of their names.
    """
    metrics = _apply_rules(
        docs, col(id_column).alias("doc_id"), text_column, host_column, rules
    )
    with Scratch(docs.sparkSession) as scratch:
        metrics = scratch.table(metrics)
        hosts = scratch.table(evaluate_hosts(metrics, rules.max_host_failure_rate))
        evaluated = metrics.join(hosts, "host", "left").fillna({"host_rejected": False})
        metric_cols = [
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ]
        is_kept = (~col("base_failed") & ~col("host_rejected")).alias("kept")
        result_cols = ["failed", "host", "host_failure_rate", "host_rejected"]
        return materialize(
            evaluated.select(
                "doc_id", *metric_cols, "base_failed", is_kept, *result_cols
            )
        )


def filter_by_quality(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass every rule and whose host is not rejected, unchanged.

    Rules are applied once, during the scan, and passing rows are anti-joined against only the rejected hosts.
    See ``evaluate_documents`` for the rules.
    """
    flagged = _apply_rules(
        docs, struct("*").alias("row"), text_column, host_column, rules
    )
    flagged = materialize(
        flagged.select("host", "failed", when(~col("failed"), col("row")).alias("row"))
    )
    rejected = (
        evaluate_hosts(flagged, rules.max_host_failure_rate)
        .filter("host_rejected")
        .select("host")
    )
    return (
        flagged.filter(~col("failed"))
        .join(materialize_as_table(rejected), "host", "left_anti")
        .select("row.*")
    )


def evaluate_hosts(evaluated_docs: DataFrame, max_rate: float) -> DataFrame:
    """Return each ``host``'s smoothed rate of ``failed`` rows and whether it exceeds ``max_rate``.

    Rates are shrunk towards an empirical beta prior fitted by the method of moments. Hosts are weighted equally
    in the fit so that a very large host does not dominate the prior. As a result, a few bad pages don't get a
    small host rejected, while a large host stays close to its observed rate. If the rates vary no more than
    sampling noise explains, the between-host variance is floored at its standard error, since that much can't be
    ruled out. If every host has a single row, hosts can't be distinguished and all get the mean rate.
    """
    hosts = evaluated_docs.filter(col("host").isNotNull()).groupBy("host")
    hosts = hosts.agg(F.count("*").alias("n"), count_if("failed").alias("failures"))
    n, failures = col("n"), col("failures")
    se = sqrt(2 * F.sum((1 - 1 / n) / n / n)) / F.count("*")
    mean, variance, noise, se = hosts.agg(
        avg(failures / n), var_pop(failures / n), avg(1 / n), se
    ).first()
    # With overdispersion rho = 1 / (alpha + beta + 1), variance = mean * (1 - mean) * (noise + (1 - noise) * rho).
    rho = 0.0
    if variance and noise < 1:
        rho = min(max(variance / (mean * (1 - mean)) - noise, se) / (1 - noise), 1.0)
    smoothed = (rho * failures + (1 - rho) * (mean or 0.0)) / (rho * n + 1 - rho)
    return hosts.select(
        "host",
        smoothed.alias("host_failure_rate"),
        (smoothed > max_rate).alias("host_rejected"),
    )


def _apply_rules(
    docs: DataFrame,
    key: Column,
    text_column: str,
    host_column: str,
    rules: QualityRules,
) -> DataFrame:
    """Return each row's ``key``, ``host``, text metrics, and ``base_failed`` and ``failed`` flags."""
    df = docs.select(
        key,
        col(host_column).alias("host"),
        coalesce(text_column, lit("")).alias("text"),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    failed = (
        base_failed
        | (col("n_symbols") > rules.max_symbols_per_word * n_words)
        | (col("n_dup_lines") > rules.max_duplicate_line_share * col("n_lines"))
        | (col("n_capitals") > rules.max_capital_share * col("word_chars"))
    )
    return _compute_text_metrics(df).withColumns(
        {"base_failed": base_failed, "failed": failed}
    )


def _compute_text_metrics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its metrics, computed without a shuffle in time roughly linear in the text length."""
    text, words, lines, windows = map(col, ("text", "words", "lines", "windows"))
    tokenized = df.withColumns(
        {
            "words": array_remove(split(text, f"[{_WHITESPACE}]+"), ""),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
            ),
        }
    )
    starts = F.slice(words, 1, greatest(size(words) - _WINDOW_SIZE + 1, lit(0)))
    hashes = transform(
        starts,
        lambda word, pos: xxhash64(
            word, *(words[pos + i] for i in range(1, _WINDOW_SIZE))
        ),
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(f"[{_SYMBOLS}]")),
        "n_capitals": regexp_count(text, lit("[A-Z]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(has_repeats, _count_repeated_words(windows)).otherwise(
            0
        ),
    }
    passthrough_cols = [name for name in df.columns if name != "text"]
    metric_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return tokenized.withColumn("windows", hashes).select(
        *passthrough_cols, *metric_cols
    )


def _count_repeated_words(window_hashes: Column) -> Column:
    """Count the words covered by a window whose hash occurs more than once."""

    def bind(value: Column, func) -> Column:
        """Apply ``func`` to ``value``, evaluating ``value`` only once no matter how often it is referenced."""
        return transform(array(value), func)[0]

    def find_repeated_starts(by_hash: Column) -> Column:
        def is_duplicate(window: Column, pos: Column) -> Column:
            prev_hash, next_hash = (
                get(by_hash, pos + offset)["hash"] for offset in (-1, 1)
            )
            return (prev_hash == window["hash"]) | (next_hash == window["hash"])

        return sort_array(F.filter(by_hash, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_SIZE)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    by_hash = sort_array(
        transform(
            window_hashes,
            lambda hash_, i: struct(hash_.alias("hash"), i.alias("start")),
        )
    )
    return bind(bind(by_hash, find_repeated_starts), count_covered_words)
