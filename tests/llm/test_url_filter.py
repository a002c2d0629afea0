import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, substring

from churnmill.llm.queries import URL_RULES
from churnmill.llm.scratch import Scratch
from churnmill.llm.url_filter import (
    RULE_SCHEMA,
    PropagationConfig,
    classify_hosts,
    classify_urls,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def test_parses_host_and_path_and_applies_longest_matching_rule(frame):
    # These URLs are synthetic test data.
    cases = [
        (
            "http://A.Example.NET/en/1?x=/y#z",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "block"),
        ("http://example.com?/de/", "example.com", "", None, "allow"),
        (
            "x://example.com/de/#http://org/fr/",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        (
            "https://casino-win.org/fr/\n1",
            "casino-win.org",
            "/fr/\n1",
            "org/fr/",
            "allow",
        ),
        ("https://casino-win.org/en/", "casino-win.org", "/en/", None, "block"),
        ("https://roads.É.org/", "roads.É.org", "/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(n, case[0], None) for n, case in enumerate(cases)]
    rules_df = frame(RULE_SCHEMA, *URL_RULES, URL_RULES[0], (None, "/", "block"))
    pages_df = frame(PAGES_SCHEMA, *rows, rows[-1]).withColumn("host", lit("clash"))
    actual = classify_urls(pages_df, rules_df).orderBy("page_id").collect()
    assert [tuple(row[1:5]) for row in actual] == [
        case[1:] for case in [*cases, cases[-1]]
    ]


def test_thousands_of_rules_for_one_domain_match_brute_force_search(frame):
    rng = random.Random(0)
    hosts = ["test", "big.test", "a.big.test", "b.big.test"]

    def generate_path() -> str:
        return "/" + "".join(rng.choices("ab𝄞/", k=rng.randint(3, 9)))

    rules = [
        (
            rng.choices(hosts, [1, 20, 1, 0])[0],
            generate_path(),
            rng.choice(["allow", "block"]),
        )
        for _ in range(3000)
    ]
    urls = [(rng.choice(hosts), generate_path()) for _ in range(300)]

    def find_longest_match(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "allow")
        )

    pages_df = frame(
        PAGES_SCHEMA,
        *((n, f"http://{host}{path}", None) for n, (host, path) in enumerate(urls)),
    )
    actual = (
        classify_urls(pages_df, frame(RULE_SCHEMA, *rules)).orderBy("page_id").collect()
    )
    assert [(row.rule, row.verdict) for row in actual] == [
        find_longest_match(*url) for url in urls
    ]


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(frame):
    links = {
        "spam.test": ["victim.test"],
        "feeder.test": ["SPAM.test"],
        "doorway.test": ["feeder.test"],
        "school.edu": ["forum.test"],
        "forum.test": ["spam.test"],
        "victim.test": ["victim.test"],
    }
    pages = [
        (
            None,
            f"http://{host}/",
            "".join(f"<A id=1 href='//{target}/x'>" for target in links[host]),
        )
        for host in links
    ]
    actual = classify_urls(frame(PAGES_SCHEMA, *pages), frame(RULE_SCHEMA)).collect()
    assert {row.host for row in actual if row.verdict == "block"} == {
        "spam.test",
        "feeder.test",
        "doorway.test",
    }


def test_host_rules_seed_propagation_but_path_rules_do_not(frame):
    # These hosts are synthetic test data.
    links = {
        "feeder.test": "www.listed.test",
        "reader.test": "mixed.test",
        "poker.listed.test": "www.listed.test",
    }
    pages = [
        (None, f"http://{host}", f'<a href="https://{target}/">')
        for host, target in links.items()
    ]
    rules = [
        ("listed.test", "/", "block"),
        ("poker.listed.test", "", "allow"),
        ("mixed.test", "/ads/", "block"),
    ]
    actual = classify_urls(
        frame(PAGES_SCHEMA, *pages), frame(RULE_SCHEMA, *rules)
    ).collect()
    assert {row.host: (row.host_verdict, row.distrust) for row in actual} == {
        "feeder.test": ("block", 0.85),
        "reader.test": ("allow", 0.0),
        "poker.listed.test": ("allow", 0.85),
    }


def test_scores_and_verdicts_match_linear_system_solution(spark, frame):
    rng = random.Random(2)
    n_hosts = 60
    config = PropagationConfig(damping=0.5, min_distrust=0.1, tolerance=0.001)
    edges = {tuple(rng.sample(range(n_hosts), 2)) for _ in range(150)}
    seeds = ["allow"] * 4 + ["block"] * 6 + [None] * (n_hosts - 10)
    transition_matrix = np.zeros((n_hosts, n_hosts))
    for source, target in edges:
        transition_matrix[target, source] = 0.5 / sum(
            source == other for other, _ in edges
        )
    trust = np.linalg.solve(
        np.eye(n_hosts) - transition_matrix, [seed == "allow" for seed in seeds]
    )
    distrust = np.linalg.solve(
        np.eye(n_hosts) - transition_matrix.T, [seed == "block" for seed in seeds]
    )
    with Scratch(spark) as scratch:
        hosts_df = frame("host int, seed string", *enumerate(seeds))
        edges_df = frame("source int, target int", *edges)
        actual = sorted(classify_hosts(hosts_df, edges_df, config, scratch).collect())
    assert [row.trust for row in actual] == pytest.approx(trust, abs=0.001)
    assert [row.distrust for row in actual] == pytest.approx(distrust, abs=0.001)
    score_verdicts = np.where((distrust >= 0.1) & (distrust > trust), "block", "allow")
    assert [row.host_verdict for row in actual] == [
        seed or verdict for seed, verdict in zip(seeds, score_verdicts)
    ]
    assert {"allow", "block"} == set(score_verdicts[10:])


def test_link_farm_classification_is_independent_of_size(spark, frame):
    farms_df = frame("size int", (16,), (18,), (200,), (10_000,)).selectExpr(
        "size", "explode(sequence(1, size)) AS n"
    )
    farm_expr = "concat('farm', n, '.of', size)"
    seed_expr = "concat('spam.of', size)"
    hub_expr = "concat('hub.of', size)"
    links_df = farms_df.selectExpr(
        f"inline(array(({farm_expr}, {seed_expr}), ({hub_expr}, {farm_expr}))) AS (source, target)"
    )
    pages_df = links_df.selectExpr(
        "0L AS page_id",
        "concat('x://', source) AS url",
        "concat('<a href=//', target) AS html",
    )
    classified_df = classify_urls(pages_df, frame(RULE_SCHEMA)).select(
        substring("host", 1, 3), "verdict", F.round("distrust", 6)
    )
    assert sorted(classified_df.distinct().collect()) == [
        ("far", "block", 0.85),
        ("hub", "block", 0.7225),
    ]


def test_handles_very_long_urls_rules_and_pages(frame):
    long_domain = "a." * 300 + "test"
    pages = [
        (1, f"http://{'b.' * 50_000}{long_domain}/x/{'y' * 10**6}", None),
        (2, "http://late.test/", "z" * 10**6),
    ]
    pages = frame(PAGES_SCHEMA, *pages).withColumn(
        "html", concat("html", lit('<a href="//spam.test">'))
    )
    actual = (
        classify_urls(pages, frame(RULE_SCHEMA, (long_domain, "/x/", "block")))
        .orderBy("page_id")
        .collect()
    )
    assert [(row.rule, row.verdict) for row in actual] == [
        (f"{long_domain}/x/", "block"),
        (None, "block"),
    ]


def test_empty_input_returns_no_rows(frame):
    assert (
        classify_urls(frame(PAGES_SCHEMA), frame(RULE_SCHEMA, *URL_RULES)).collect()
        == []
    )
