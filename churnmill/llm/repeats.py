"""Exact substring deduplication of a corpus using a sparse suffix array.

Sorting all suffixes would shuffle hundreds of times the corpus size. However, identical *windows* of
the minimum length have the same minimizer (the substring with the lowest hash, called ``core`` in the
code) at the same offset. It is therefore enough to sort the suffixes after each minimizer and the
reversed prefixes before it:

1. Split each text into overlapping *pieces*: runs of consecutive windows that share a minimizer. Only
   their hashes are shuffled. Most minimizers occur once and need no further processing.
2. Mark identical pieces as duplicates and keep one representative for the remaining steps.
3. Group the distinct pieces into *buckets* by minimizer and deep-shallow sort each bucket in both
   directions. The longest common prefixes (LCP) of adjacent entries identify the duplicate windows exactly.
4. Split buckets too large for one task into shorter pieces with longer cores and process them recursively.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from churnmill.llm.deep_shallow import common_prefix_length, deep_shallow_argsort
from churnmill.llm.scratch import Scratch
from churnmill.llm.texts import slice_batches, encode_utf8
from churnmill.operators.keyed import lookup_join
from churnmill.session import materialize

MAX_BUCKET_SIZE = 5_000

_SEGMENT_WINDOWS = 1 << 15
_SORT_BATCH_SIZE = 10_000
_SPLITS_PER_LEVEL = 8
# Rows are keyed by ID and text hash, so null and duplicate IDs need no special handling.
_ROW_KEY = ["doc_id", "text_hash"]
_PIECE_KEY = ["bucket", "digest"]
_PIECE_SCHEMA = "doc_id long, text_hash long, bucket long, digest long, start long, end long, length int, anchor int"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_substrings(
    docs_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = 400,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. All occurrences are
    removed, including overlapping ones and those within a single document. Each output row contains
    ``doc_id``, the original size ``n_bytes``, the maximal removed ``spans``, the remaining bytes in
    ``kept``, their decoded ``text`` (dropping characters split by a span boundary), and the other input
    columns in the struct ``rest``.

    Null text is treated as empty and remains null in ``text``. Each row is a separate document regardless
    of its ID, so duplicate rows match each other. IDs must be integers. Texts are never truncated, and
    empty input produces empty output. A task sorts at most ``max_bucket`` pieces together.
    """
    if min_length < 1 or max_bucket < 2:
        raise ValueError(
            "The length must be positive, and a bucket must hold two pieces."
        )
    passthrough_cols = [
        docs_df["`{}`".format(name.replace("`", "``"))]
        for name in docs_df.columns
        if name != text_column
    ]
    encoded_df = docs_df.select(
        col(id_column).cast("long").alias("doc_id"),
        xxhash64(encode_utf8(text_column)).alias("text_hash"),
        encode_utf8(text_column).alias("text"),
        col(text_column).isNull().alias("missing"),
        struct(*passthrough_cols).alias("rest"),
    )
    with Scratch(docs_df.sparkSession) as scratch:
        spans_df = _find_repeated_spans(
            encoded_df.select(*_ROW_KEY, "text"), min_length, max_bucket, scratch
        )
        doc_spans_df = spans_df.groupBy(*_ROW_KEY).agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        doc_spans_df = materialize(scratch.table(doc_spans_df))
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary, text string"
    return lookup_join(encoded_df, doc_spans_df, _ROW_KEY).mapInArrow(
        _remove_spans, StructType.fromDDL(schema).add(encoded_df.schema["rest"])
    )


def _find_repeated_spans(
    texts_df: DataFrame, length: int, max_bucket: int, scratch: Scratch
) -> DataFrame:
    """Return the ``start`` and ``end`` offsets of the spans to remove. Spans may overlap."""
    core = 1 << max(length // 3, 1).bit_length() - 1
    pieces_df = scratch.table(
        texts_df.mapInArrow(partial(_pieces, length=length, core=core), _PIECE_SCHEMA)
    )
    is_periodic = col("end") - col("start") > col("length")
    bucket_stats_df = pieces_df.groupBy("bucket").agg(
        count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("mixed")
    )
    candidates_df = scratch.table(
        pieces_df.join(
            scratch.table(bucket_stats_df.filter(col("n") > 1).drop("n")), "bucket"
        )
    )
    full_matches_df = pieces_df.filter(is_periodic).select(*_ROW_KEY, "start", "end")
    full_matches_df = full_matches_df.union(
        candidates_df.filter(~col("mixed")).select(full_matches_df.columns)
    )

    mixed_df = candidates_df.filter("mixed")
    first_aggs = [
        first(name).alias(name) for name in (*_ROW_KEY, "start", "length", "anchor")
    ]
    distinct_pieces_df = mixed_df.groupBy(*_PIECE_KEY).agg(
        count("*").alias("copies"), *first_aggs
    )
    request = struct(*_PIECE_KEY, "copies", "anchor", "start", "length")
    requests_df = distinct_pieces_df.groupBy(*_ROW_KEY).agg(
        collect_list(request).alias("wanted")
    )
    schema = "bucket long, digest long, copies long, anchor int, text binary"
    # Duplicate rows emit their pieces again. This is harmless because those pieces already have multiple copies.
    source_texts_df = lookup_join(
        texts_df, scratch.table(requests_df), _ROW_KEY, "inner"
    )
    piece_bytes_df = scratch.table(
        source_texts_df.mapInArrow(_attach_piece_bytes, schema)
    )
    ranges_df = scratch.table(
        _find_repeated_ranges(piece_bytes_df, length, core, max_bucket, scratch)
    )
    start = col("start") + col("low")
    end = col("start") + col("high")
    return full_matches_df.union(
        mixed_df.join(ranges_df, _PIECE_KEY).select(*_ROW_KEY, start, end)
    )


def _find_repeated_ranges(
    pieces_df: DataFrame, length: int, core: int, max_bucket: int, scratch: Scratch
) -> DataFrame:
    """Return the byte range from ``low`` to ``high`` covered by duplicate windows, for each piece that has any.

    The range is contiguous because every window in a piece contains its core, which starts at ``anchor``.
    """
    ranges_df = pieces_df.filter(col("copies") > 1).select(
        *_PIECE_KEY, lit(0).alias("low"), F.length("text").alias("high")
    )
    if core < length:
        hot_buckets_df = scratch.table(
            pieces_df.groupBy("bucket")
            .count()
            .filter(col("count") > max_bucket)
            .select("bucket")
        )
        sorted_df = (
            pieces_df.join(hot_buckets_df, "bucket", "left_anti")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        find_repeats = partial(_find_repeats_in_buckets, length=length, core=core)
        ranges_df = ranges_df.union(
            sorted_df.mapInArrow(
                find_repeats, "bucket long, digest long, low int, high int"
            )
        )
        if not hot_buckets_df.isEmpty():
            max_windows = -(-(length - core + 1) // _SPLITS_PER_LEVEL)
            splits_df = scratch.table(
                _split_pieces(
                    pieces_df.join(hot_buckets_df, "bucket", "left_semi"),
                    length,
                    max_windows,
                )
            )
            first_aggs = [first(name).alias(name) for name in ("anchor", "text")]
            distinct_splits_df = scratch.table(
                splits_df.groupBy(*_PIECE_KEY).agg(
                    count("*").alias("copies"), *first_aggs
                )
            )
            split_ranges_df = scratch.table(
                _find_repeated_ranges(
                    distinct_splits_df,
                    length,
                    length - max_windows + 1,
                    max_bucket,
                    scratch,
                )
            )
            low = col("start") + col("low")
            high = col("start") + col("high")
            ranges_df = ranges_df.union(
                splits_df.join(split_ranges_df, _PIECE_KEY).select(
                    "parent_bucket", "parent_digest", low, high
                )
            )
    return ranges_df.groupBy(*_PIECE_KEY).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )


def _split_pieces(pieces_df: DataFrame, length: int, max_windows: int) -> DataFrame:
    """Split pieces by offset from the core into shorter pieces of at most ``max_windows`` windows.

    Identical windows have the same offset, so they stay in the same bucket. The substring common to all
    windows of a split becomes its new, longer core.
    """
    min_offset = col("anchor") + length - F.length("text")
    steps = sequence(
        floor(min_offset / max_windows).cast("int"),
        floor(col("anchor") / max_windows).cast("int"),
    )
    exploded_df = pieces_df.withColumn("step", explode(steps))
    core_start = col("anchor") - col("step") * max_windows
    start = greatest(core_start - max_windows + 1, lit(0))
    text = substring("text", start + 1, core_start + length - start)
    return exploded_df.select(
        col("bucket").alias("parent_bucket"),
        col("digest").alias("parent_digest"),
        start.alias("start"),
        xxhash64(
            substring("text", core_start + 1, lit(length - max_windows + 1))
        ).alias("bucket"),
        xxhash64(text, core_start - start).alias("digest"),
        (core_start - start).alias("anchor"),
        text.alias("text"),
    )


def _minimizer_positions(data: np.ndarray, length: int, core: int) -> np.ndarray:
    """Return the start position of each window's leftmost minimizer. ``core`` must be a power of two."""
    hashes, span = data.astype(np.uint32), 1
    while span < core:
        hashes = (
            hashes[:-span] * np.uint32((0x9E3779B1 * (2 * span + 1)) & 0xFFFFFFFF)
            + hashes[span:]
        )
        span *= 2
    hashes = (hashes ^ hashes >> np.uint32(15)) * np.uint32(0x85EBCA6B)
    min_keys = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span, num_candidates = 1, length - core + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span += step
    return min_keys.astype(np.uint32)


def _split_by_minimizer(text: bytes, length: int, core: int) -> list[list[int]]:
    """Split a text into pieces, each returned as ``[bucket, digest, start, end, length, anchor]``.

    Periodic text produces consecutive identical pieces. These are merged into one with the ``end`` of the last.
    """
    pieces: list[list[int]] = []
    for offset in range(0, len(text) - length + 1, _SEGMENT_WINDOWS):
        segment = text[offset : offset + _SEGMENT_WINDOWS + length - 1]
        anchors = _minimizer_positions(np.frombuffer(segment, np.uint8), length, core)
        starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        for start, next_start, anchor in zip(
            starts, [*starts[1:], len(anchors)], anchors[starts].tolist()
        ):
            end = next_start - 1 + length
            digest = xxhash.xxh3_64_intdigest(segment[start:end])
            if pieces and pieces[-1][1] == digest:
                pieces[-1][3] = offset + end
            else:
                bucket = xxhash.xxh3_64_intdigest(segment[anchor : anchor + core])
                pieces.append(
                    [
                        bucket,
                        digest,
                        offset + start,
                        offset + end,
                        end - start,
                        anchor - start,
                    ]
                )
    return pieces


def _pieces(
    batches: Iterator[pa.RecordBatch], length: int, core: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in slice_batches(batches):
        pieces_per_text = [_split_by_minimizer(text, length, core) for text in texts]
        row_keys = batch.select(_ROW_KEY).take(
            np.repeat(
                np.arange(len(pieces_per_text)),
                [len(pieces) for pieces in pieces_per_text],
            )
        )
        values = (
            np.array([*itertools.chain.from_iterable(pieces_per_text)], np.uint64)
            .reshape(-1, 6)
            .view(np.int64)
            .T
        )
        columns = [
            *row_keys.columns,
            *map(pa.array, values[:4]),
            *map(pa.array, values[4:].astype(np.int32)),
        ]
        yield pa.record_batch(
            columns, [*_ROW_KEY, *_PIECE_KEY, "start", "end", "length", "anchor"]
        )


def _attach_piece_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the pieces listed in each row's ``wanted`` column, with their bytes extracted from the text."""
    for batch, texts in slice_batches(batches):
        requests = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        row_indices = np.repeat(
            np.arange(len(texts)), batch["wanted"].value_lengths()
        ).tolist()
        locations = zip(
            row_indices, requests["start"].to_pylist(), requests["length"].to_pylist()
        )
        piece_bytes = pa.array(
            [
                texts[row_idx][start : start + length]
                for row_idx, start, length in locations
            ],
            pa.binary(),
        )
        yield requests.select([*_PIECE_KEY, "copies", "anchor"]).append_column(
            "text", piece_bytes
        )


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], length: int, core: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges covered by windows shared with another piece. Input must be sorted by bucket."""
    column_names = [*_PIECE_KEY, "anchor", "text"]
    pieces = (
        piece
        for batch, _ in slice_batches(batches)
        for piece in zip(*(batch[name].to_pylist() for name in column_names))
    )
    groups, num_pieces = [], 0
    for _, bucket in itertools.groupby(pieces, lambda piece: piece[0]):
        pieces_by_core: dict[bytes, list] = {}
        for piece in bucket:
            pieces_by_core.setdefault(piece[3][piece[2] : piece[2] + core], []).append(
                piece
            )
        for group in pieces_by_core.values():
            if len(group) > 1:
                groups.append(group)
                num_pieces += len(group)
        if num_pieces >= _SORT_BATCH_SIZE:
            yield _find_shared_windows(groups, length, core)
            groups, num_pieces = [], 0
    if groups:
        yield _find_shared_windows(groups, length, core)


class _SuffixArray:
    """Sort order and LCP array for groups of strings, with each group sorted independently."""

    def __init__(self, groups: Iterator[list[bytes]]):
        order, lcp = [], []
        for strings in groups:
            sorted_indices, offset = deep_shallow_argsort(strings), len(order)
            order += [offset + idx for idx in sorted_indices]
            lcp += [
                -1,
                *(
                    common_prefix_length(strings[a], strings[b])
                    for a, b in itertools.pairwise(sorted_indices)
                ),
            ]
        self._common = np.array(lcp, np.int32)
        self._rank = np.argsort(order)
        self.longest_match = np.maximum(self._common, np.append(self._common[1:], -1))[
            self._rank
        ]

    def classes(self, indices: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return equivalence class IDs, equal for strings in a group that share their first ``prefix_length`` bytes."""
        return np.cumsum(self._common < prefix_length)[self._rank[indices]]


def _find_shared_windows(
    groups: list[list[tuple]], length: int, core: int
) -> pa.RecordBatch:
    """Return each piece's range of duplicate windows, found by matching the bytes on both sides of the core."""
    prefixes = _SuffixArray(
        [text[:anchor][::-1] for *_, anchor, text in group] for group in groups
    )
    suffixes = _SuffixArray(
        [text[anchor + core :] for *_, anchor, text in group] for group in groups
    )
    buckets, digests, anchors = np.array(
        [piece[:3] for group in groups for piece in group], np.int64
    ).T
    context_length = length - core
    num_pieces = len(anchors)
    min_offsets = np.full(num_pieces, context_length + 1)
    max_offsets = np.full(num_pieces, -1)
    for offset in range(context_length + 1):
        candidates = np.flatnonzero(
            (prefixes.longest_match >= offset)
            & (suffixes.longest_match >= context_length - offset)
        )
        if len(candidates) > 1:
            window_keys = prefixes.classes(candidates, offset) * (
                num_pieces + 1
            ) + suffixes.classes(candidates, context_length - offset)
            _, window_ids, window_counts = np.unique(
                window_keys, return_inverse=True, return_counts=True
            )
            duplicates = candidates[window_counts[window_ids] > 1]
            min_offsets[duplicates] = np.minimum(min_offsets[duplicates], offset)
            max_offsets[duplicates] = offset
    has_match = max_offsets >= 0
    low = (anchors - max_offsets).astype(np.int32)
    high = (anchors - min_offsets + length).astype(np.int32)
    return pa.record_batch(
        [buckets[has_match], digests[has_match], low[has_match], high[has_match]],
        [*_PIECE_KEY, "low", "high"],
    )


def _merge_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in slice_batches(batches):
        removed_spans = [_merge_spans(spans) for spans in batch["spans"].to_pylist()]
        kept_bytes = []
        decoded_texts = []
        for text, spans, is_null in zip(
            texts, removed_spans, batch["missing"].to_pylist()
        ):
            boundaries = [0, *itertools.chain.from_iterable(spans), len(text)]
            parts = [
                text[start:end]
                for start, end in zip(boundaries[0::2], boundaries[1::2])
            ]
            kept_bytes.append(b"".join(parts))
            decoded_texts.append(
                None
                if is_null
                else "".join(part.decode(errors="ignore") for part in parts)
            )
        sizes = pa.array(map(len, texts), pa.int64())
        result_columns = [
            pa.array(removed_spans, _SPANS_TYPE),
            pa.array(kept_bytes, pa.binary()),
            pa.array(decoded_texts, pa.string()),
        ]
        column_names = ["doc_id", "n_bytes", "spans", "kept", "text", "rest"]
        yield pa.record_batch(
            [batch["doc_id"], sizes, *result_columns, batch["rest"]], column_names
        )
