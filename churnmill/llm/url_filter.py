"""Allow or block URLs using rules and trust and distrust scores propagated over the host link graph.

Trust is a personalised PageRank from the trusted seeds, as in TrustRank (Gyöngyi et al., 2004).
Distrust runs the same walk in reverse from the blocked seeds: it measures how much a host's own personalised
PageRank contributes to them (Andersen et al., 2007). Linking to spam raises a host's distrust, no matter how
many other hosts do the same; being linked from spam does not. Implemented entirely in Spark SQL.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from churnmill.llm.scratch import Scratch
from churnmill.operators.keyed import lookup_join
from churnmill.session import materialize

RULE_SCHEMA = "host string, path string, verdict string"

# Default seeds: hosts are blocked if their name contains one of these whole words, or trusted by domain.
BLOCKED_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "malware",
    "payday",
    "phishing",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)
TRUSTED_DOMAINS = (
    "edu",
    "gov",
    "int",
    "mil",
    "ac.uk",
    "gov.uk",
    "europa.eu",
    "wikipedia.org",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class PropagationConfig:
    """Seed and score propagation settings. Each seed starts with a score of 1, regardless of graph size.

    The word and domain fields are intended for short lists. Put long lists in the rules table, where
    every host-wide rule defines a seed and takes precedence.

    A host is blocked if it is a blocked seed, or if it is not a trusted seed and its distrust is at least
    ``min_distrust`` and exceeds its trust. With the defaults, this takes just over a third of its links
    pointing to blocked seeds. Propagation converges once no score can still increase by ``tolerance``.
    """

    blocked_words: tuple[str, ...] = BLOCKED_WORDS
    blocked_domains: tuple[str, ...] = ()
    trusted_domains: tuple[str, ...] = TRUSTED_DOMAINS
    damping: float = 0.85
    tolerance: float = 0.005
    min_distrust: float = 0.3


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each URL, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's scores.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains by path prefix. The longest matching rule
    takes precedence; ties go to the longer host, then to a block. Rules with a null field are ignored.
    A rule whose path is ``/`` or empty applies to entire hosts and makes them blocked or trusted seeds.
    URLs with no matching rule fall back to the host's verdict.

    Null HTML has no links, and URLs and HTML are never truncated. Every row is returned regardless of its
    id, and empty input produces empty output. Other columns are ignored, regardless of their names.
    """
    url = coalesce(url_column, lit(""))
    parsed_pages = pages.select(
        col(id_column).alias("page_id"),
        _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        array_distinct(
            regexp_extract_all(html_column, lit(_LINKED_HOST_PATTERN), 1)
        ).alias("targets"),
    )
    urls = parsed_pages.drop("targets")
    with Scratch(pages.sparkSession) as scratch:
        ranked_rules = scratch.table(_rank_rules(rules))
        prefix_lengths = scratch.table(
            ranked_rules.select("domain", length("prefix").alias("length")).distinct()
        )
        links = parsed_pages.select(
            col("host").alias("source"), explode("targets").alias("target")
        )
        links = links.withColumn("target", _ascii_lower(col("target")))
        edges = scratch.table(
            links.filter(
                (col("source") != "") & (col("source") != col("target"))
            ).distinct()
        )
        hosts = scratch.table(
            parsed_pages.select("host").union(edges.select("target")).distinct()
        )
        hosts_with_rules = hosts.join(
            _find_best_rule_matches(
                hosts.withColumn("path", lit("/")), ranked_rules, prefix_lengths
            ),
            "host",
            "left",
        )
        seed = coalesce("winner.verdict", _seed_verdict(col("host"), propagation))
        seeded_hosts = scratch.table(
            hosts_with_rules.select("host", seed.alias("seed"))
        )
        classified_hosts = materialize(
            scratch.table(classify_hosts(seeded_hosts, edges, propagation, scratch))
        )
        rule_matches = materialize(
            scratch.table(_find_best_rule_matches(urls, ranked_rules, prefix_lengths))
        )
    # There can be one rule match per URL, so use a sort-merge join instead of broadcasting them.
    return lookup_join(
        lookup_join(urls, classified_hosts, ["host"]),
        rule_matches.hint("merge"),
        ["host", "path"],
    ).select(
        "page_id",
        "host",
        "path",
        col("winner.name").alias("rule"),
        coalesce("winner.verdict", "host_verdict").alias("verdict"),
        "host_verdict",
        "trust",
        "distrust",
    )


def classify_hosts(
    hosts: DataFrame, edges: DataFrame, propagation: PropagationConfig, scratch: Scratch
) -> DataFrame:
    """Add ``trust``, ``distrust`` and ``host_verdict`` columns to ``hosts``.

    ``hosts`` has a ``host`` and a ``seed`` (allow, block or null) column. ``edges`` holds the distinct
    links from ``source`` to ``target``.
    """
    is_blocked = col("seed").eqNullSafe("block")
    is_trusted = col("seed").eqNullSafe("allow")
    weighted_edges = compute_edge_weights(edges, propagation, scratch)
    trust = personalised_pagerank(
        hosts.filter(is_trusted), weighted_edges, propagation, scratch
    )
    distrust = personalised_pagerank(
        hosts.filter(is_blocked), weighted_edges, propagation, scratch, backwards=True
    )
    scored = hosts.join(trust.toDF("host", "trust"), "host", "left")
    scored = scored.join(distrust.toDF("host", "distrust"), "host", "left")
    is_suspicious = (
        ~is_trusted
        & (col("distrust") >= propagation.min_distrust)
        & (col("distrust") > col("trust"))
    )
    verdict = when(is_blocked | is_suspicious, "block").otherwise("allow")
    return scored.fillna(0.0, ["trust", "distrust"]).withColumn("host_verdict", verdict)


def compute_edge_weights(
    edges: DataFrame, propagation: PropagationConfig, scratch: Scratch
) -> DataFrame:
    """Add each edge's weight as ``share``: the damping factor divided by the source's out-degree."""
    if not 0 <= propagation.damping < 1 or propagation.tolerance <= 0:
        raise ValueError("The damping must be below 1 and the tolerance positive.")
    source_weights = edges.groupBy("source").agg(
        (propagation.damping / count("*")).alias("share")
    )
    return scratch.table(lookup_join(edges, source_weights, ["source"], "inner"))


def personalised_pagerank(
    seeds: DataFrame,
    weighted_edges: DataFrame,
    propagation: PropagationConfig,
    scratch: Scratch,
    backwards: bool = False,
) -> DataFrame:
    """Compute a ``score`` per ``host``: 1 for a seed, plus the weighted scores of the hosts that link to it.

    With ``backwards``, scores come from the hosts it links to instead. Each iteration propagates only the
    previous iteration's score deltas, so it touches only reached hosts. The damping factor shrinks the sum
    of the deltas in a forward iteration and their maximum in a backward one; either norm bounds what the
    remaining iterations can add to any host.
    """
    from_column, to_column, norm = (
        ("target", "source", F.max) if backwards else ("source", "target", F.sum)
    )
    error_bound_factor = propagation.damping / (1 - propagation.damping)
    deltas = all_deltas = scratch.table(seeds.select("host", lit(1.0).alias("score")))
    while (
        deltas.agg(norm("score")).first()[0] or 0
    ) * error_bound_factor >= propagation.tolerance:
        contributions = weighted_edges.join(
            deltas, col(from_column) == col("host")
        ).groupBy(col(to_column).alias("host"))
        deltas = scratch.table(
            contributions.agg(F.sum(col("score") * col("share")).alias("score"))
        )
        all_deltas = all_deltas.union(deltas)
    return all_deltas.groupBy("host").agg(F.sum("score").alias("score"))


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Return the top ``rule`` per ``domain`` and path ``prefix``, as a struct that sorts by precedence."""
    domain = _ascii_lower(col("host"))
    name = concat(domain, col("path"))
    rule = struct(
        length(name).alias("length"),
        length("host").alias("depth"),
        "verdict",
        name.alias("name"),
    )
    valid_rules = rules.dropna(subset=["host", "path", "verdict"])
    return valid_rules.groupBy(domain.alias("domain"), col("path").alias("prefix")).agg(
        F.max(rule).alias("rule")
    )


def _find_best_rule_matches(
    urls: DataFrame, rules: DataFrame, prefix_lengths: DataFrame
) -> DataFrame:
    """Return the highest-precedence rule as ``winner`` for each ``host`` and ``path`` that matches a rule.

    Each path is truncated to each of its domains' ``prefix_lengths``, which turns prefix matching into an
    equi-join. The cost per URL therefore stays the same for a domain with millions of rules, and the rules
    are never collected.
    """
    (max_depth,) = prefix_lengths.agg(F.max(_labels(col("domain")))).first()
    url_domains = urls.select(
        "host",
        "path",
        explode(_domain_suffixes(col("host"), max_depth or 1)).alias("domain"),
    )
    url_prefixes = lookup_join(
        url_domains, prefix_lengths, ["domain"], "inner"
    ).withColumn("prefix", left("path", "length"))
    return (
        lookup_join(url_prefixes, rules, ["domain", "prefix"], "inner")
        .groupBy("host", "path")
        .agg(F.max("rule").alias("winner"))
    )


def _seed_verdict(host: Column, propagation: PropagationConfig) -> Column:
    is_blocked = arrays_overlap(
        split(host, "[^a-z0-9]+"), _string_array(propagation.blocked_words)
    )
    is_blocked |= _is_in_domains(host, propagation.blocked_domains)
    return when(is_blocked, "block").when(
        _is_in_domains(host, propagation.trusted_domains), "allow"
    )


def _is_in_domains(host: Column, domains: tuple[str, ...]) -> Column:
    max_depth = max((domain.count(".") + 1 for domain in domains), default=1)
    return arrays_overlap(_domain_suffixes(host, max_depth), _string_array(domains))


def _labels(host: Column) -> Column:
    return size(split(host, r"\."))


def _domain_suffixes(host: Column, max_depth: int) -> Column:
    """Return the host's domain suffixes, including the host itself, that have at most ``max_depth`` labels."""
    label_counts = sequence(lit(1), least(_labels(host), lit(max_depth)))
    return transform(
        label_counts, lambda n: call_function("substring_index", host, lit("."), -n)
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _string_array(values: tuple[str, ...]) -> Column:
    return lit(list(values)).cast("array<string>")
