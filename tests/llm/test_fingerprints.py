import hashlib
import random
import re
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from churnmill.llm.fingerprints import (
    MODULUS,
    MultisetHash,
    apply_edits,
    fingerprint_documents,
    from_hex,
    sum_fingerprints,
    to_hex,
)
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose
from tests.plans import get_physical_plan

SCHEME = MultisetHash()
PAIRS_SCHEMA = f"{DOCS_SCHEMA}, other string"


@pytest.fixture
def prints(frame):
    return lambda *texts: [
        row.fingerprint
        for row in fingerprint_documents(
            frame(DOCS_SCHEMA, *enumerate(texts))
        ).collect()
    ]


def test_fingerprint_equals_sum_of_paragraph_vectors(frame, prints):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "One. Two!  One.\n\n...\nOne", "same\n" * 70_000]
    texts += [
        "\n".join(prose(rng, 9).replace("é ", ". ") for _ in range(size))
        for size in (1, 4, 900)
    ]
    lines_per_doc = [
        [line for line in re.split("[\r\n]", text or "") if line] for text in texts
    ]
    sentences = {
        line: [s for s in re.split(r"[.!?]+\s*", line, flags=re.A) if s]
        for lines in lines_per_doc
        for line in lines
    }
    sentences_df = frame(
        "sentence string",
        *(
            (sentence,)
            for line_sentences in sentences.values()
            for sentence in line_sentences
        ),
    )
    hashes = dict(sentences_df.select("sentence", F.hash("sentence")).collect())

    def compute_vector(line: str) -> np.ndarray:
        digests = b"".join(
            hashlib.sha512(f"{i}:{line}".encode()).digest()
            for i in range(SCHEME.digests)
        )
        lanes = np.zeros(SCHEME.sentence_lanes, int)
        for sentence in sentences[line]:
            lane, is_negative = divmod(
                hashes[sentence] % (2 * SCHEME.sentence_lanes), 2
            )
            lanes[lane] += -1 if is_negative else 1
        return np.concatenate([np.frombuffer(digests, ">u4"), lanes])

    vectors = {line: compute_vector(line) for line in sentences}
    assert prints(*texts) == [
        (sum(map(vectors.get, lines), np.zeros(SCHEME.width, int)) % MODULUS).tolist()
        for lines in lines_per_doc
    ]


def test_fingerprint_ignores_paragraph_order_but_detects_content_changes(prints):
    original, reordered, *modified = prints(
        "a. b\nc\nc", "c\r\n\r\na. b\nc\n", "a. b\nc", "b. a\nc\nc", "a. b\nc\nC", ""
    )
    assert (
        original == reordered
        and len({tuple(fingerprint) for fingerprint in (original, *modified)}) == 5
    )


def test_incremental_update_matches_full_recompute(frame, prints):
    rng = random.Random(2)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    for _ in range(300):
        old = rng.choices(["a", "b. c", "", "d"], k=rng.randrange(12))
        start = rng.randint(0, len(old))
        new = [
            *old[:start],
            *rng.choices("abe", k=rng.randrange(3)),
            *old[start + rng.randrange(3) :],
        ]
        pairs.append(("\n".join(old), "\n".join(new)))
    docs_df = frame(PAIRS_SCHEMA, *((None, *pair) for pair in pairs)).withColumns(
        {"fingerprint": lit(1), "text_0": lit(2)}
    )
    result_df = fingerprint_documents(docs_df, ["other"])
    rows = result_df.collect()
    assert [row.compared.other.fingerprint for row in rows] == prints(
        *(new for _, new in pairs)
    )
    assert [row.n_chars for row in rows] == [len(old or "") for old, _ in pairs]
    assert all(0 <= row.compared.other.likeness <= 1 for row in rows)
    assert all(
        row.compared.other.likeness == 1
        for row, (old, new) in zip(rows, pairs)
        if old == new
    )
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)


@pytest.mark.parametrize("size", [10, 1000])
def test_similarity_estimates_fraction_of_shared_sentences(frame, size):
    rng, rows = random.Random(size), []
    for percent in (0, 30, 60, 90) * 15:
        left, right = ([prose(rng, 4) for _ in range(size)] for _ in range(2))
        num_shared = size * percent // 100
        rows.append(
            (
                percent,
                ". ".join(left),
                ". ".join(left[:num_shared] + right[num_shared:]),
            )
        )
    estimates = (
        fingerprint_documents(frame(PAIRS_SCHEMA, *rows), ["other"])
        .select("doc_id", "compared.other.likeness")
        .collect()
    )
    errors = [abs(similarity - percent / 100) for percent, similarity in estimates]
    assert statistics.mean(errors) < 0.06 and max(errors) < 0.3


def test_apply_edits_updates_stored_fingerprints_without_source_text(frame, prints):
    stored_df = fingerprint_documents(
        frame(DOCS_SCHEMA, (1, "a\nb\nc"), (2, "a"), (3, None), (None, "z"))
    )
    stored_df = stored_df.withColumn(
        "fingerprint", from_hex(to_hex(col("fingerprint")))
    )
    edits = [
        (1, None, "d"),
        (1, "d\ne", "b"),
        (3, "x", None),
        (3, "x", None),
        (9, "y", None),
        (None, "y", None),
    ]
    actual = dict(
        apply_edits(
            stored_df, frame("doc_id long, inserted string, deleted string", *edits)
        ).collect()
    )
    assert [actual[doc_id] for doc_id in (1, 2, 3, None)] == prints(
        "e\nc\na", "a", "x\nx", "z"
    ) and len(actual) == 4


def test_shard_fingerprint_is_independent_of_document_boundaries(frame, prints):
    docs_df = frame(
        DOCS_SCHEMA,
        (1, "a\nb"),
        (1, "c"),
        (1, "c"),
        (None, "c\nb\nc"),
        (None, "a"),
        (None, None),
    )
    sums = dict(
        sum_fingerprints(
            fingerprint_documents(docs_df.repartition(3)), ["doc_id"]
        ).collect()
    )
    assert [sums[1], sums[None]] == prints("a\nb\nc\nc") * 2


def test_custom_hash_scheme_and_empty_input(frame):
    wide_df = fingerprint_documents(
        frame(DOCS_SCHEMA, (1, "text")),
        scheme=MultisetHash(digests=32, sentence_lanes=1),
    )
    assert re.fullmatch(
        "[0-9a-f]{4104}", wide_df.select(to_hex(col("fingerprint"))).first()[0]
    )
    assert fingerprint_documents(frame(PAIRS_SCHEMA), ["other"]).collect() == []
