"""Benchmark decontamination using size-partitioned MinHash containment search.

A short item inside a long document has a Jaccard similarity near zero, so comparing two sketches
would miss it. Instead, only the items are sketched, by their smallest shingle hashes, and every document
shingle is looked up in the sketches. Items are partitioned by size, in powers of two, and each
partition's sketches are just long enough that a document containing the required fraction of an item
must hit its sketch several times. There are no false negatives, and candidates are verified on all shingles.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from churnmill.llm.scratch import Scratch
from churnmill.llm.texts import (
    PUNCTUATION_TABLE,
    Words,
    distinct,
    mix64,
    concat_ranges,
    slice_batches,
    encode_utf8,
    window_hashes,
)
from churnmill.operators.keyed import lookup_join
from churnmill.session import materialize, materialize_as_table

# Hashes added beyond the minimum needed for full recall, so that one chance hit does not produce a candidate.
_EXTRA_SKETCH_HASHES = 2
_FILTER_SIZE = 1 << 22
# A 32 MB Bloom filter. With ten million sketch hashes, the false positive rate is one shingle in 15,000.
_SIEVE_BITS, _SIEVE_PROBES = 28, 6
# A document that matched an item before passage removal is still contaminated if it retains this percentage of it.
_REMNANT_PERCENT = 10
# Latin-1 spaces and punctuation, plus the general and CJK punctuation blocks.
_UNICODE_PUNCTUATION = re.compile(
    r"[\xa0-\xbf\N{EN QUAD}-\N{NOMINAL DIGIT SHAPES}\N{IDEOGRAPHIC SPACE}-\N{WAVY DASH}]"
)
# Rows are keyed by id and text hash, so null and duplicate ids need no special handling.
_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class ContainmentSearch:
    """Search documents for the benchmark texts in ``items``, a table with ``item_id`` and ``text``.

    A document of any length matches an item if it contains at least ``percent`` of the item's distinct
    ``width``-word shingles, at any position. Case, punctuation and Unicode composition are ignored, and an
    item shorter than ``width`` words must occur in full. Null or wordless texts and empty tables, on either
    side, produce no matches. Ids are integers and may be null or duplicated. Other columns may have
    any names.

    Items are deduplicated by text before indexing and matching. The texts are indexed in blocks of about
    ``block_bytes``, which bounds how much is collected and broadcast at a time. The search scans the full set
    of documents once: with several blocks, a Bloom filter over all their sketches prefilters the candidates.
    """

    items: DataFrame
    width: int = 5
    percent: int = 80
    block_bytes: int = 16 << 20

    def report(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, the highest ``containment``, ``n_items`` and ``item_id`` for each row.

        ``n_items`` counts the distinct matching items. ``item_id`` is the best match, with ties broken by
        smallest id. Unmatched rows have a null ``item_id``, and 0 for ``n_items`` and ``containment``.
        """
        keyed_docs = _add_row_key(docs, id_column, text_column)
        best_match = F.min(
            struct((-col("containment")).alias("rank"), "containment", "first_id")
        ).alias("best")
        match_summary = (
            self._matches(keyed_docs)
            .groupBy(*_ROW_KEY)
            .agg(best_match, F.sum("copies").alias("n"))
        )
        return lookup_join(
            keyed_docs.select(*_ROW_KEY), match_summary, _ROW_KEY
        ).select(
            "doc_id",
            col("best").isNotNull().alias("contaminated"),
            coalesce("best.containment", lit(0.0)).alias("containment"),
            coalesce("n", lit(0)).alias("n_items"),
            col("best.first_id").alias("item_id"),
        )

    def matches(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``item_id`` and the exact ``containment`` for every match."""
        item_matches = self._matches(_add_row_key(docs, id_column, text_column)).join(
            self._items().drop("text"), "item_hash"
        )
        return (
            item_matches.groupBy(*_ROW_KEY, "item_id")
            .agg(F.max("containment").alias("containment"))
            .drop("text_hash")
        )

    def clean(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        uncut: DataFrame | None = None,
    ) -> DataFrame:
        """Drop contaminated rows from ``docs`` and return the rest unchanged.

        ``uncut`` optionally holds the original documents, before passages were removed from them. A row whose
        original matched an item is also dropped if it still contains at least 10% of that item.
        """
        keyed_docs = _add_row_key(docs, id_column, text_column)
        leaked_keys = self._matches(keyed_docs).select(*_ROW_KEY)
        if uncut is not None:
            prior_matches = materialize_as_table(
                self._matches(_add_row_key(uncut, id_column, text_column)).select(
                    "doc_id", "item_hash"
                )
            )
            relaxed_search = replace(self, percent=min(self.percent, _REMNANT_PERCENT))
            partial_matches = relaxed_search._matches(
                keyed_docs.join(prior_matches, "doc_id", "left_semi")
            )
            leaked_keys = materialize_as_table(
                leaked_keys.union(
                    partial_matches.join(
                        prior_matches, prior_matches.columns, "left_semi"
                    ).select(*_ROW_KEY)
                )
            )
        return lookup_join(keyed_docs, leaked_keys, _ROW_KEY, "left_anti").select(
            "row.*"
        )

    def _items(self) -> DataFrame:
        text = encode_utf8("text")
        return self.items.select(
            col("item_id").cast("long"),
            xxhash64(text).alias("item_hash"),
            text.alias("text"),
        )

    def _matches(self, keyed_docs: DataFrame) -> DataFrame:
        """Return each matching (row, item text) pair with its ``containment`` and the text's ``copies`` and ``first_id``."""
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive and the percentage between 1 and 100."
            )
        spark = keyed_docs.sparkSession
        schema = "doc_id long, text_hash long, item_hash long, containment double"
        with Scratch(spark) as scratch:
            items_by_text = self._items().distinct().groupBy("item_hash", "text")
            items = scratch.table(
                items_by_text.agg(
                    count("*").alias("copies"), F.min("item_id").alias("first_id")
                )
            )
            num_blocks = (
                items.agg(F.sum(length("text"))).first()[0] or 0
            ) // self.block_bytes + 1

            def build_index(block: int) -> list[_Sketches]:
                block_items = items.filter(pmod("item_hash", lit(num_blocks)) == block)
                return self._index(block_items.select("item_hash", "text").toArrow())

            texts, all_matches = keyed_docs.select(*_ROW_KEY, "text"), None
            if num_blocks > 1:
                texts = _prefilter_candidates(
                    texts,
                    (
                        sketches
                        for block in range(num_blocks)
                        for sketches in build_index(block)
                    ),
                    scratch,
                )
            for block in range(num_blocks):
                # Plain pickle would serialize the index class by reference, and executors may be unable to import it.
                index = spark.sparkContext.broadcast(
                    cloudpickle.dumps(build_index(block))
                )
                block_matches = scratch.table(
                    texts.mapInArrow(partial(_search_batches, index=index), schema)
                )
                index.destroy()
                all_matches = (
                    block_matches
                    if all_matches is None
                    else all_matches.union(block_matches)
                )
            return materialize(
                scratch.table(
                    all_matches.distinct().join(items.drop("text"), "item_hash")
                )
            )

    def _index(self, items: pa.Table) -> list["_Sketches"]:
        """Build one sketch index per shingle width. Only items shorter than ``width`` words add extra widths."""
        items_by_width = defaultdict(list)
        for batch, texts in slice_batches(items.to_batches()):
            words = _tokenize_normalized(texts)
            for item_hash, hashes in zip(
                batch["item_hash"].to_pylist(),
                np.split(words.hashes(), words.bounds[1:-1]),
            ):
                if width := min(self.width, len(hashes)):
                    items_by_width[width].append(
                        (item_hash, distinct(window_hashes(hashes, width)))
                    )
        return [
            _Sketches(shingled_items, width, self.percent)
            for width, shingled_items in items_by_width.items()
        ]


def _add_row_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = encode_utf8(text_column)
    key_cols = col(id_column).cast("long").alias("doc_id"), xxhash64(text).alias(
        "text_hash"
    )
    return docs.select(*key_cols, text.alias("text"), struct("*").alias("row"))


def _tokenize_normalized(texts: list[bytes]) -> Words:
    def normalize(text: bytes) -> bytes:
        return _UNICODE_PUNCTUATION.sub(
            " ", unicodedata.normalize("NFC", text.decode(errors="replace")).lower()
        ).encode()

    return Words.of(
        [text if text.isascii() else normalize(text) for text in texts],
        PUNCTUATION_TABLE,
    )


def sketch_length(size: int, percent: int) -> int:
    """Return the bottom-k sketch length for the size partition containing items with ``size`` shingles."""
    partition_limit = 1 << (size - 1).bit_length()
    return (100 - percent) * partition_limit // 100 + 1 + _EXTRA_SKETCH_HASHES


class _Sketches:
    """An inverted index of bottom-k MinHash sketches, with the full shingle sets for verification."""

    def __init__(self, items: list[tuple[int, np.ndarray]], width: int, percent: int):
        self.width, self._percent = width, percent
        self._keys, shingle_sets = zip(*items)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._shingles = np.concatenate(shingle_sets)
        self._bounds = np.concatenate(([0], np.cumsum(sizes)))
        sketches = [
            shingles[: sketch_length(len(shingles), percent)]
            for shingles in shingle_sets
        ]
        lengths = np.array([len(sketch) for sketch in sketches])
        self._hits_needed = lengths - (100 - percent) * sizes // 100
        hashes = np.concatenate(sketches)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self._items = np.repeat(np.arange(len(shingle_sets)), lengths)[order]
        self._filter = np.zeros(_FILTER_SIZE, bool)
        self._filter[_filter_slots(hashes)] = True

    def search(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (document index, item key, containment) for each match in the documents delimited by ``bounds``."""
        shingles = window_hashes(word_hashes, self.width)
        positions = np.flatnonzero(self._filter[_filter_slots(shingles)])
        doc_indices = np.searchsorted(bounds, positions, "right") - 1
        in_bounds = positions + self.width <= bounds[doc_indices + 1]
        unique_docs, starts = np.unique(doc_indices[in_bounds], return_index=True)
        for doc_index, probes in zip(
            unique_docs.tolist(), np.split(shingles[positions[in_bounds]], starts[1:])
        ):
            candidates = self._candidates(distinct(probes))
            if candidates:
                doc_shingles = distinct(
                    shingles[bounds[doc_index] : bounds[doc_index + 1] - self.width + 1]
                )
                for item in candidates:
                    item_shingles = self._shingles[
                        self._bounds[item] : self._bounds[item + 1]
                    ]
                    overlap = np.count_nonzero(
                        doc_shingles[
                            np.minimum(
                                np.searchsorted(doc_shingles, item_shingles),
                                len(doc_shingles) - 1,
                            )
                        ]
                        == item_shingles
                    )
                    if 100 * overlap >= self._percent * len(item_shingles):
                        yield doc_index, self._keys[item], overlap / len(item_shingles)

    def _candidates(self, probes: np.ndarray) -> list[int]:
        starts = np.searchsorted(self.hashes, probes)
        counts = np.searchsorted(self.hashes, probes, "right") - starts
        if not counts.any():
            return []
        items, hits = np.unique(
            self._items[np.repeat(starts, counts) + concat_ranges(counts)],
            return_counts=True,
        )
        return items[hits >= self._hits_needed[items]].tolist()


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_FILTER_SIZE - 1)).view(np.int64)


def _prefilter_candidates(
    texts: DataFrame, all_sketches: Iterable[_Sketches], scratch: Scratch
) -> DataFrame:
    """Keep rows with a shingle that passes a Bloom filter of all sketch hashes. No true match is dropped."""
    bits = np.zeros(1 << _SIEVE_BITS - 3, np.uint8)
    widths = set()
    for sketches in all_sketches:
        widths.add(sketches.width)
        for probe in range(_SIEVE_PROBES):
            np.bitwise_or.at(bits, *_bloom_positions(sketches.hashes, probe))
    bloom_filter = texts.sparkSession.sparkContext.broadcast(bits)
    candidates = scratch.table(
        texts.mapInArrow(
            partial(_apply_bloom_filter, sieve=bloom_filter, widths=widths),
            texts.schema,
        )
    )
    bloom_filter.destroy()
    return candidates


def _bloom_positions(hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter byte offset and single-bit mask for each hash."""
    bit_index = mix64(hashes + np.uint64(probe)) >> np.uint64(64 - _SIEVE_BITS)
    return (bit_index >> np.uint64(3)).view(np.int64), np.uint8(1) << (
        bit_index & np.uint64(7)
    ).astype(np.uint8)


def _apply_bloom_filter(
    batches: Iterator[pa.RecordBatch], sieve: Broadcast, widths: set[int]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in slice_batches(batches):
        words = _tokenize_normalized(texts)
        is_candidate = np.zeros(len(texts), bool)
        hashes = words.hashes()
        for width in widths:
            shingles = window_hashes(hashes, width)
            positions = np.arange(len(shingles))
            for probe in range(_SIEVE_PROBES):
                byte_offsets, masks = _bloom_positions(shingles[positions], probe)
                positions = positions[sieve.value[byte_offsets] & masks > 0]
            is_candidate[np.searchsorted(words.bounds, positions, "right") - 1] = True
        yield batch.filter(is_candidate)


def _search_batches(
    batches: Iterator[pa.RecordBatch], index: Broadcast
) -> Iterator[pa.RecordBatch]:
    all_sketches = cloudpickle.loads(index.value)
    for batch, texts in slice_batches(batches):
        words = _tokenize_normalized(texts)
        hashes = words.hashes()
        matches = [
            match
            for sketches in all_sketches
            for match in sketches.search(hashes, words.bounds)
        ]
        if matches:
            doc_indices, item_hashes, containments = zip(*matches)
            columns = [
                *batch.select(_ROW_KEY).take(list(doc_indices)).columns,
                pa.array(item_hashes, pa.int64()),
                pa.array(containments),
            ]
            yield pa.record_batch(columns, [*_ROW_KEY, "item_hash", "containment"])
