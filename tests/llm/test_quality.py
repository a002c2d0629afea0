import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from churnmill.llm.quality import evaluate_documents, evaluate_hosts, filter_by_quality
from churnmill.llm.queries import quality_verdicts
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose, split_words
from tests.plans import get_physical_plan

SOURCED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(
        tuple(words[start : start + 8]) for start in range(len(words) - 7)
    )
    repeated_positions = {
        start + i
        for start in range(len(words) - 7)
        if ngram_counts[tuple(words[start : start + 8])] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(frame):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na \n#<b>|",
        "go " * 8,
        "go " * 9,
        prose(rng, 30_000, 2),
        prose(rng, 19),
        prose(rng, 20),
    ]
    texts += [
        prose(rng, rng.randrange(120), rng.choice([1, 2, 50])).replace("w1 ", "w1\n")
        for _ in range(60)
    ]
    rows = [
        *((doc_id, text, None) for doc_id, text in enumerate(texts)),
        (1, "again", "a"),
        (None, "no id", "a"),
    ]
    actual = evaluate_documents(
        frame(SOURCED_DOCS_SCHEMA, *rows).withColumn("words", lit(1))
    ).collect()
    assert Counter(tuple(row[:7]) for row in actual) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_rejects_large_low_quality_host_but_keeps_host_with_few_documents(frame):
    rng = random.Random(4)
    counts_by_host = {"farm": (10, 90), "tiny": (1, 2), None: (1, 30)} | {
        f"site{n}": (27, 3) for n in range(12)
    }
    texts = [
        (prose(rng, 40 if n < n_good else 3), host)
        for host, (n_good, n_bad) in counts_by_host.items()
        for n in range(n_good + n_bad)
    ]
    docs_df = frame(
        SOURCED_DOCS_SCHEMA, *((doc_id, *row) for doc_id, row in enumerate(texts))
    )
    docs_df = docs_df.union(
        frame(
            SOURCED_DOCS_SCHEMA,
            (None, " ".join(f"LOUD{n}" for n in range(30)), "site0"),
        )
    )
    evaluated = evaluate_documents(docs_df).collect()
    assert {row.host for row in evaluated if row.host_rejected} == {"farm"}
    assert all(
        row.kept == (row.n_words >= 20 and row.host != "farm") for row in evaluated
    )
    assert [row.doc_id for row in evaluated if row.kept and row.failed] == [None]
    filtered_df = filter_by_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
    )
    assert Counter(row.source for row in filtered_df.collect()) == {
        host: n_good for host, (n_good, _) in counts_by_host.items() if host != "farm"
    }


@pytest.fixture
def shrunk_rates(frame):
    def estimate_failure_rates(sizes, failures):
        hosts_df = frame(
            "host int, n int, failures int",
            *zip(range(len(sizes)), sizes, map(int, failures)),
        )
        docs_df = hosts_df.select("*", explode(sequence(lit(1), "n"))).withColumn(
            "failed", expr("col <= failures")
        )
        return [
            row.host_failure_rate
            for row in sorted(evaluate_hosts(docs_df, 0.6).collect())
        ]

    return estimate_failure_rates


@pytest.mark.parametrize("weight", [5, 1000])
def test_rates_approximate_posterior_means_under_true_prior(shrunk_rates, weight):
    rng = np.random.default_rng(1)
    sizes = rng.integers(weight // 2, 2 * weight, 3000)
    failures = rng.binomial(sizes, rng.beta(0.2 * weight, 0.8 * weight, len(sizes)))
    posterior_means = (failures + 0.2 * weight) / (sizes + weight)
    errors = np.abs(shrunk_rates(sizes.tolist(), failures) - posterior_means)
    assert errors.mean() < 0.1 * np.abs(failures / sizes - posterior_means).mean()


def test_shrinkage_when_host_variance_is_within_sampling_noise(shrunk_rates):
    assert shrunk_rates([1] * 4, [1, 0, 0, 0]) == [0.25] * 4 and shrunk_rates(
        [5, 9], [0, 0]
    ) == [0, 0]
    *small_host_rates, large_host_rate = shrunk_rates(
        [4] * 500 + [50_000], [1] * 500 + [45_000]
    )
    assert small_host_rates == pytest.approx(
        [0.25] * 500, abs=0.01
    ) and large_host_rate == pytest.approx(0.9, abs=0.01)


def test_verdicts_agree_with_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    rows = verdicts_df.filter("NOT base_failed").collect()
    assert all(row.kept and not row.failed for row in rows if row.quality)
    assert sum(not row.failed for row in rows if not row.quality) <= 0.1 * sum(
        not row.quality for row in rows
    )


def test_empty_input_returns_no_rows(frame):
    assert (
        evaluate_documents(frame(SOURCED_DOCS_SCHEMA)).collect()
        == filter_by_quality(frame(SOURCED_DOCS_SCHEMA)).collect()
        == []
    )
