import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from churnmill.llm.packing import pack_pieces, plan_packing, assemble_sequences
from churnmill.llm.queries import packed_pieces
from churnmill.llm.tokens import (
    CachingEncoder,
    default_tokenizer_path,
    tokenize_documents,
)
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose

TEXT_FRAGMENTS = [
    *" \n\t.,'!<aé×1\u00a0\u2003\x85日",
    "  ",
    "'s",
    "Zoo",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(Path(default_tokenizer_path()).read_text())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode([text.encode() for text in texts])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def pack_sequentially(lengths, capacity):
    large_lengths = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop(0))
        paired_length = next(
            (n for n in large_lengths if loads[-1] + n <= capacity), None
        )
        if paired_length:
            large_lengths.remove(paired_length)
            loads[-1] += paired_length
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_packing_plan_matches_sequential_packing(histogram):
    loads = Counter()
    for placement in plan_packing(histogram, 30):
        for i in range(placement.count):
            loads[placement.first_sequence + i // placement.each] += placement.length
    assert sorted(loads.values()) == pack_sequentially(
        list(Counter(histogram).elements()), 30
    )


def test_packed_sequences_contain_all_tokens_without_gaps(frame, tokenizer):
    rng = random.Random(2)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 63,
                " a" * 64,
                " a" * 127,
                *(prose(rng, rng.randrange(60)) for _ in range(200)),
            ]
        )
    ]
    rows += [rows[9], (None, "no id")]
    packed_df = pack_pieces(
        tokenize_documents(frame(DOCS_SCHEMA, *rows), capacity=64).withColumns(
            {"offset": lit(-1), "rank": lit(0)}
        ),
        64,
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, stop in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            expected[
                doc_id,
                piece,
                max(stop - 64, 0),
                np.array(ids[max(stop - 64, 0) : stop], "<u4").tobytes(),
            ] += 1
    pieces = packed_df.orderBy("offset").collect()
    assert (
        Counter((row.doc_id, row.piece, row.start, bytes(row.ids)) for row in pieces)
        == expected
    )
    sequences = defaultdict(bytes)
    for row in pieces:
        assert len(sequences[row.sequence_id]) == 4 * row.offset
        sequences[row.sequence_id] += row.ids
    assert sorted(len(ids) // 4 for ids in sequences.values()) == pack_sequentially(
        [row.length for row in pieces], 64
    )
    assert {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_sample_data_has_under_one_percent_padding_and_valid_checksums(
    spark, sample_dir, tokenizer
):
    pieces = packed_pieces(spark, sample_dir).collect()
    assert sum(row.length for row in pieces) > 0.99 * 1024 * len(
        {row.sequence_id for row in pieces}
    )
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in docs
    }
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )


def test_long_text_is_encoded_without_truncation(frame, tokenizer):
    text = prose(random.Random(3), 100_000)
    ids = b"".join(
        row.ids
        for row in sorted(tokenize_documents(frame(DOCS_SCHEMA, (1, text))).collect())
    )
    assert np.frombuffer(ids, "<u4").tolist() == [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        2,
    ]


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(frame):
    assert pack_pieces(tokenize_documents(frame(DOCS_SCHEMA))).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            frame(
                "doc_id long, piece int, length long",
                (1, 0, None),
                (2, 0, 2000),
                (3, 0, 5),
            )
        )
