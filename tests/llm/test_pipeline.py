import random

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, prose

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, spans string"


@pytest.fixture(scope="module")
def texts():
    """Return synthetic documents keyed by ID, including a case targeted at each pipeline stage."""
    rng = random.Random(11)
    clean_docs = {doc_id: prose(rng, 300) for doc_id in range(20)}
    clean_docs[19] = prose(rng, 100_000)
    passage = prose(rng, 55)
    benchmark_item = prose(rng, 20)
    quoted = prose(rng, 40)
    unquoted = prose(rng, 60)
    dirty_docs = {
        30: "buy " * 200,
        31: clean_docs[1],
        32: apply_random_edits(rng, clean_docs[2], 3),
        33: f"{prose(rng, 100)} {passage} {prose(rng, 100)}",
        34: f"{passage}\n{prose(rng, 150)}",
        35: f"{prose(rng, 200)} {benchmark_item}",
        36: f"{prose(rng, 50)} {quoted} {unquoted}",
        37: f"{prose(rng, 5)} {quoted}",
    }
    reference_texts = {
        "passage": passage,
        "items": [benchmark_item, f"{quoted} {unquoted}"],
    }
    return (
        clean_docs | dirty_docs | dict(enumerate(EDGE_CASE_TEXTS, 40)) | reference_texts
    )


@pytest.fixture
def folder(frame, texts, tmp_path):
    rows = [
        (key, text, None, "site", len(text or ""), 1, "x")
        for key, text in texts.items()
        if isinstance(key, int)
    ]
    frame(INPUT_SCHEMA, *rows, rows[5]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    frame("item_id long, text string", *enumerate(texts["items"])).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_handles_its_target_case_and_preserves_clean_documents(
    spark, texts, folder
):
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    remaining_ids_per_stage = [range(31, 38), range(33, 38), range(33, 37), (33, 34)]
    for (name, stage), remaining_ids in zip(
        corpus_pipeline.STAGES, remaining_ids_per_stage
    ):
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        assert docs_df.dtypes == input_df.dtypes and set(rows_by_id) == {
            *range(20),
            *remaining_ids,
        }
        assert all(rows_by_id[doc_id].text == texts[doc_id] for doc_id in range(20))
        assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    assert docs_df.count() == 22 and rows_by_id[34].text == texts[34].removeprefix(
        texts["passage"]
    )
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == set(
        rows_by_id
    )


@pytest.mark.parametrize("odd", [[], [*EDGE_CASE_TEXTS, "twice"]])
def test_each_stage_handles_edge_case_and_empty_input_in_isolation(
    spark, frame, folder, odd
):
    docs_df = frame(
        INPUT_SCHEMA,
        *(
            (i or None, text, None, None, None, None, None)
            for i, text in enumerate(odd)
        ),
    )
    docs_df = docs_df.union(docs_df.filter("text = 'twice'"))
    counts = [
        stage(spark, docs_df, folder).select("doc_id").distinct().count()
        for _, stage in corpus_pipeline.STAGES
    ]
    # The first stage drops every text as too short; the third drops the repeated-letter text as entirely duplicated.
    assert counts == ([0, 7, 6, 7, 7] if odd else [0] * 5)
