"""Vectorized tokenization and shingling of text batches, for use on executors."""

import itertools
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

SLICE_BYTES = 2 << 20

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the ASCII ``separators`` to spaces."""
    source = string.ascii_uppercase + separators
    return bytes.maketrans(
        source.encode(), string.ascii_lowercase.encode() + b" " * len(separators)
    )


WHITESPACE_TABLE = make_translation_table(string.whitespace)
PUNCTUATION_TABLE = make_translation_table(string.whitespace + string.punctuation)


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield batch slices of about ``size`` bytes of text, each paired with the values of its ``text`` column.

    A task's working memory then scales with the slice size or the longest text, not Spark's batch size.
    """
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(end_offsets // size)) + 1).tolist(),
            batch.num_rows,
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            if end > start:
                batch_slice = batch.slice(start, end - start)
                yield batch_slice, batch_slice["text"].to_pylist()


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each value in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return (
        values[np.concatenate(([True], values[1:] != values[:-1]))]
        if len(values)
        else values
    )


class Words(NamedTuple):
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` starts at word ``bounds[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], table: bytes = WHITESPACE_TABLE) -> "Words":
        data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[0::2]
        return cls(
            data,
            starts,
            boundaries[1::2],
            np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)])),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = (
            mix64(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        long_indices = np.flatnonzero(lengths > 8)
        if len(long_indices):
            block_counts = (lengths[long_indices] - 1) // 8
            word_indices = np.repeat(long_indices, block_counts)
            offsets = 8 * (concat_ranges(block_counts) + 1)
            blocks = (
                uint64_view[self.starts[word_indices] + offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
            )
            hashes[long_indices] += np.add.reduceat(
                mix64(mix64(blocks) + offsets.astype(np.uint64)),
                np.cumsum(block_counts) - block_counts,
            )
        return mix64(hashes)


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` words, ignoring text boundaries."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_windows]
    for shift in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[shift : shift + num_windows]
    return mix64(hashes)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = Words.of(texts)
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)
    return [
        (
            distinct(shingle_hashes[start : end - width + 1])
            if end - start >= width
            else window_hashes(word_hashes[start:end], end - start or 1)
        )
        for start, end in itertools.pairwise(words.bounds.tolist())
    ]


def iter_shingled_rows(
    batches: Iterator[pa.RecordBatch], width: int, *column_names: str
) -> Iterator[tuple]:
    """Yield one tuple per row: the values of ``column_names`` followed by the shingle set of its ``text``."""
    for batch, texts in slice_batches(batches):
        yield from zip(
            *(batch[name].to_pylist() for name in column_names),
            shingle_sets(texts, width)
        )
