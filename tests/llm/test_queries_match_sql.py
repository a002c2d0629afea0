"""Compare the corpus queries with their reference SQL on the sample data and on small edge-case tables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from churnmill.llm import queries, queries_sql
from tests.comparing import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, prose

QUERY_SQL_PAIRS = [
    (queries.warc_round_trip, queries_sql.ARCHIVED_PAGES),
    (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS),
    (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
    (queries.near_duplicates, queries_sql.NEAR_DUPLICATE_CLASSES),
]
# These URLs are synthetic test data.
URLS = [
    None,
    "",
    "no scheme.net/",
    "http://NET/",
    "x://a.example.net/en/ é\n?q",
    "://example.com/de/#a",
    "s://org",
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    rng = random.Random(3)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    passage = prose(rng, 40)
    near_duplicate_chain = [prose(rng, 150)]
    for _ in range(6):
        near_duplicate_chain.append(
            apply_random_edits(rng, near_duplicate_chain[-1], 2)
        )
    regular_texts = [
        *near_duplicate_chain,
        passage.upper(),
        f"{prose(rng, 90)}\n{apply_random_edits(rng, passage, 1)}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    regular_texts += [prose(rng, 30) for _ in range(60)]
    junk_texts = [f"{prose(rng, 9)}\n" * 5 for _ in range(30)] + [
        "# $ " + prose(rng, 3),
        "A b C d",
        "a B c D",
        passage,
    ]
    texts = [*regular_texts, *junk_texts]
    sources = [
        *(rng.choice(["one", "two", None]) for _ in regular_texts),
        *["junk"] * len(junk_texts),
    ]
    pages = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, passage, passage]
    tables = {
        "documents": {
            "doc_id": range(len(texts), 0, -1),
            "text": texts,
            "source": sources,
        },
        "benchmark": {
            "item_id": [4, 3, 3, 2, 1, None],
            "text": [passage, passage, passage, "B, c!", None, "one"],
        },
        "pages": {"page_id": range(len(pages), 0, -1), "url": URLS * 2, "html": pages},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_url_verdicts_use_longest_matching_rule(spark, data_dir):
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("rule_verdict")
    actual_df = queries.url_verdicts(spark, data_dir).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_matches_sql(actual_df, queries_sql.URL_RULE_MATCHES, data_dir)
