"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import codecs
import json
import os
import re
import struct
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from churnmill.llm.texts import concat_ranges, slice_batches, encode_utf8

_SLICE_BYTES = 4 << 20
_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_LENGTH = 64
# A UTF-8 word of Latin letters, which the byte-level pre-tokenizer does not split.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
_UNSAFE_TOKEN = re.compile(r"[ \n]|[A-Za-z][!-@]|^\w+$")
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_BYTE_TO_CODE_POINT = {
    byte: 256 + i for i, byte in enumerate((*range(0x21), *range(0x7F, 0xA1), 0xAD))
}
_BYTE_ALPHABET = "".join(
    chr(_BYTE_TO_CODE_POINT.get(byte, byte)) for byte in range(256)
)


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds the token ids as little-endian 32-bit integers. Each document is encoded without special
    tokens or truncation and terminated with ``end_id``. Documents longer than ``capacity`` are split into
    pieces, with the remainder in the first piece.

    Every row is a separate document, even if its id is duplicated. Ids must be integers, and null text is
    treated as empty. Empty input produces empty output, and other columns are ignored. The tokenizer file
    is read on the driver and broadcast to the executors.
    """
    holder = docs.sparkSession.sparkContext.broadcast(
        {"json": Path(tokenizer_file or default_tokenizer_path()).read_text()}
    )
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        encode_utf8(text_column).alias("text"),
    )
    tokenize_batches = partial(_pieces, holder=holder, capacity=capacity, end_id=end_id)
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class CachingEncoder:
    """Batch encoder that caches token ids per chunk and only tokenizes cache misses.

    Byte-level BPE never merges across pre-tokenizer boundaries, so a text can be split at a subset of
    them without changing its ids. Plain-word chunks skip the pre-tokenizer and go directly to the BPE
    model. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_chunks = _can_split_at_words(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each text, packed as little-endian 32-bit integers."""
        if not self._by_chunks:
            return self._ask(texts)
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.append(
            _find_word_boundaries(np.frombuffer(data, np.uint8)), True
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pa.Array.from_buffers(
            pa.large_binary(),
            len(chunk_offsets) - 1,
            [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)],
        )
        dict_array = chunks.dictionary_encode()
        unique_chunks = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._look_up(unique_chunks), pa.large_binary()).take(
            dict_array.indices
        )
        _, offsets, ids = encoded.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            np.searchsorted(chunk_offsets, text_offsets)
        ].tolist()
        return [
            ids[start:end].to_pybytes() if end > start else b""
            for start, end in zip(bounds, bounds[1:])
        ]

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_CHUNKS:
            self._known.clear()
        encoded = list(map(self._known.get, chunks))
        bpe_tokenize = self._tokenizer.model.tokenize
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            chunk = chunks[i]
            if _PLAIN_WORD.fullmatch(chunk):
                ids = [
                    token.id
                    for token in bpe_tokenize(
                        codecs.charmap_decode(chunk, None, _BYTE_ALPHABET)[0]
                    )
                ]
                encoded[i] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                (encoded[i],) = self._ask([chunk])
            if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
                self._known[chunk] = encoded[i]
        return encoded

    def _ask(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]


def _can_split_at_words(config: dict) -> bool:
    """Check for plain byte-level BPE with no added token that is a word or could span a chunk boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _UNSAFE_TOKEN.search(token["content"])
            for token in config.get("added_tokens", ())
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions where a new chunk can start.

    Boundaries fall before a space or line feed that follows a visible character, after such a line feed
    if a letter follows it, and between a letter and a digit or ASCII punctuation up to ``@``.
    """
    is_boundary = np.zeros(len(data), bool)
    current = data[2:]
    previous = data[1:-1]
    lead_byte = data[:-2]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    follows_visible = (previous > 0x20) & (previous < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    is_line_end = follows_visible & (current == ord("\n"))
    is_boundary[2:] = (
        is_line_end
        | follows_visible & (current == ord(" "))
        | is_letter[1:-1] & (current > 0x20) & (current <= ord("@"))
    )
    is_boundary[3:] |= is_line_end[:-1] & is_letter[3:]
    return is_boundary


def _pieces(
    batches: Iterator[pa.RecordBatch], holder: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Each task has one core. Cache the encoder in the broadcast value, which workers reuse across tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if "encoder" not in holder.value:
        holder.value["encoder"] = CachingEncoder(holder.value["json"])
    encoder = holder.value["encoder"]
    end_token = end_id.to_bytes(4, "little")
    for batch, texts in slice_batches(batches, _SLICE_BYTES):
        encoded_docs = [ids + end_token for ids in encoder.encode(texts)]
        token_counts = np.array([len(ids) // 4 for ids in encoded_docs])
        piece_counts = -(-token_counts // capacity)
        doc_index, piece_index = np.repeat(
            np.arange(len(token_counts)), piece_counts
        ), concat_ranges(piece_counts)
        stop = (
            token_counts[doc_index]
            - (piece_counts[doc_index] - 1 - piece_index) * capacity
        )
        start = np.maximum(stop - capacity, 0)
        ids = [
            encoded_docs[row][4 * lo : 4 * hi]
            for row, lo, hi in zip(doc_index.tolist(), start.tolist(), stop.tolist())
        ]
        columns = [
            batch["doc_id"].take(doc_index),
            piece_index.astype(np.int32),
            start,
            stop - start,
            pa.array(ids, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
