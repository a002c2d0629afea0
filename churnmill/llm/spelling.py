"""Spelling variant detection using a sorted permuterm index (Garfield, 1976).

Each word is given a terminator and rotated so that each letter comes last in turn: ``colour$`` gives
``r$colou``. Dropping the last letter leaves the prefix ``r$colo``. After sorting by prefix, the *range* of
entries for a prefix contains the words with any letter at that position, which differ by a substitution,
and the word with that letter deleted, ``color``, whose full rotation equals the prefix.

A range has at most one entry per letter of the alphabet plus one, regardless of vocabulary size.
The scan computes each entry's neighbour count and most frequent neighbour without generating pairs.
"""

import itertools
import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    left,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    sequence,
    shiftright,
    substr,
    substring,
    translate,
    when,
)

from churnmill.llm.scratch import Scratch
from churnmill.operators.keyed import lookup_join
from churnmill.session import materialize

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# Longer prefixes are sorted by digest, because the total size of a word's rotations is quadratic in its length.
MAX_UNHASHED_LETTERS = 64

# This byte never occurs in valid UTF-8.
_TERMINATOR = b"\xff"
# What an entry skips: nothing, a letter, or a letter equal to the previous one. Deleting either of two
# identical adjacent letters gives the same word, so only the first counts as a deletion.
_NOTHING, _LETTER, _DOUBLE = range(3)
_ENTRY_SCHEMA = "prefix binary, skips long, rank long"
_ENTRY_BATCH_SIZE = 50_000
_NO_NEIGHBOUR_RANK = np.iinfo(np.int64).max


def word_occurrences(
    docs_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    letters: str = LATIN_LETTERS,
    min_length: int = 1,
) -> DataFrame:
    """Tokenize documents into one ``doc_id``, ``word`` row per maximal run of at least ``min_length`` letters.

    Only A-Z is lowercased. ``letters`` is the body of a regex character class. Texts are never truncated, and
    null or empty texts produce no rows. IDs are passed through unchanged, and rows are not deduplicated.
    """
    lowercased = translate(text_column, string.ascii_uppercase, string.ascii_lowercase)
    tokens = regexp_extract_all(
        lowercased, lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    return docs_df.select(col(id_column).alias("doc_id"), explode(tokens).alias("word"))


def group_variants(
    occurrences_df: DataFrame,
    *,
    word_column: str = "word",
    min_length: int = 7,
    min_count: int = 2,
    ratio: int = 10,
) -> DataFrame:
    """Group spelling variants among words with at least ``min_length`` code points and ``min_count`` occurrences.

    Words are *neighbours* if their Levenshtein distance in code points is 1. The result has one row per word:

    - ``word``, ``n``: the word and its occurrence count.
    - ``n_near``, ``nearest``: the number of neighbours and the most frequent one. Ties are broken by
      ascending code point order.
    - ``form``, ``form_n``: that neighbour and its count if it is at least ``ratio`` times as frequent, else null.
    - ``root``: the canonical spelling reached by following ``form`` links, or the word itself if it has no form.

    Null words are dropped and duplicate rows are counted. Words may have any length and any characters; those
    longer than ``MAX_UNHASHED_LETTERS`` are compared by 128-bit digests. Empty input produces empty output.
    Other columns are not read.
    """
    if ratio <= 1:
        raise ValueError("The ratio must exceed 1, or forms could lead in circles.")
    counts_df = occurrences_df.groupBy(col(word_column).alias("word")).agg(
        count("*").alias("n")
    )
    counts_df = counts_df.filter(
        (F.length("word") >= min_length) & (col("n") >= min_count)
    )
    with Scratch(occurrences_df.sparkSession) as scratch:
        # Rank by descending frequency so that the lowest-ranked candidate is the preferred form.
        words_df = scratch.table(
            counts_df.orderBy(desc("n"), "word").withColumn(
                "rank", monotonically_increasing_id()
            )
        )
        # Each small row explodes into about twenty entries, so Spark's size-based partitioning would overload tasks.
        repartitioned_df = words_df.repartition(
            int(scratch.spark.conf.get("spark.sql.shuffle.partitions")), "rank"
        )
        index_df = (
            build_rotation_index(repartitioned_df)
            .repartitionByRange("prefix")
            .sortWithinPartitions("prefix")
        )
        entry_stats_df = index_df.mapInArrow(
            _scan_ranges, "rank long, n_near long, best long"
        )
        neighbours_df = entry_stats_df.groupBy("rank").agg(
            F.sum("n_near").alias("n_near"), F.min("best").alias("best")
        )
        # Use sort-merge joins: these tables grow with the vocabulary, so they must not be broadcast.
        enriched_df = words_df.join(neighbours_df.hint("merge"), "rank", "left")
        # Words without neighbours join on their own rank to avoid skew on a null join key.
        enriched_df = enriched_df.withColumn("best", coalesce("best", "rank"))
        enriched_df = lookup_join(
            enriched_df,
            words_df.toDF("nearest", "nearest_n", "best").hint("merge"),
            ["best"],
        )
        has_form = col("nearest_n") >= ratio * col("n")
        variants_df = scratch.table(
            enriched_df.select(
                "word",
                when(has_form, col("nearest")).alias("form"),
                "n",
                coalesce("n_near", lit(0)).alias("n_near"),
                when(has_form, col("nearest_n")).alias("form_n"),
                nullif("nearest", "word").alias("nearest"),
            )
        )
        resolved_df = variants_df.join(
            _resolve_roots(variants_df, ratio, scratch).hint("merge"), "word", "left"
        )
        root = coalesce("root", "word").alias("root")
        return materialize(
            resolved_df.select("word", "form", root, "n", "n_near", "form_n", "nearest")
        )


def build_rotation_index(words_df: DataFrame) -> DataFrame:
    """Build permuterm entries for each ``word`` and ``rank``: every rotation, with and without its last letter."""
    word = col("word")
    pos = shiftright("entry", 1)
    num_skipped = col("entry") % 2
    length = F.length(word)
    entries_df = words_df.filter(length <= MAX_UNHASHED_LETTERS + 1)
    entries_df = entries_df.withColumn("entry", explode(sequence(lit(0), 2 * length)))
    head = left(word, pos)
    tail = substr(word, pos + num_skipped + 1)
    is_double = (pos > 0) & (substring(word, pos, 1) == substring(word, pos + 1, 1))
    unhashed_df = entries_df.filter(
        length - num_skipped <= MAX_UNHASHED_LETTERS
    ).select(
        concat(tail.cast("binary"), lit(_TERMINATOR), head.cast("binary")).alias(
            "prefix"
        ),
        when(num_skipped == 0, _NOTHING)
        .when(is_double, _DOUBLE)
        .otherwise(_LETTER)
        .cast("long")
        .alias("skips"),
        "rank",
    )
    long_words_df = words_df.filter(length > MAX_UNHASHED_LETTERS).select(
        "word", "rank"
    )
    return unhashed_df.union(
        long_words_df.mapInArrow(_hash_long_rotations, _ENTRY_SCHEMA)
    )


def _hash_long_rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in _long_entries(**row)
    )
    for chunk in itertools.batched(entries, _ENTRY_BATCH_SIZE):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], ["prefix", "skips", "rank"]
        )


def _long_entries(word: str, rank: int) -> Iterator[tuple[bytes, int, int]]:
    """Yield the entries longer than ``MAX_UNHASHED_LETTERS``, hashing each side of the terminator separately."""
    head_digests = _prefix_digests(word)
    tail_digests = _prefix_digests(word[::-1])[::-1]
    for pos in range(len(word) + 1):
        yield b"".join(
            (tail_digests[pos], _TERMINATOR, head_digests[pos])
        ), _NOTHING, rank
        if pos < len(word) and len(word) - 1 > MAX_UNHASHED_LETTERS:
            skip_type = _DOUBLE if pos and word[pos - 1] == word[pos] else _LETTER
            yield b"".join(
                (tail_digests[pos + 1], _TERMINATOR, head_digests[pos])
            ), skip_type, rank


def _prefix_digests(word: str) -> np.ndarray:
    """Return one 16-byte digest row per prefix of ``word``, from the empty prefix to the full word."""
    hasher = xxhash.xxh3_128()
    digests = bytearray(hasher.digest())
    for letter in word:
        hasher.update(letter.encode())
        digests += hasher.digest()
    return np.frombuffer(digests, np.uint8).reshape(-1, 16)


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted entries by prefix, buffering each batch's last range because the next batch may continue it."""
    pending = None
    for batch in batches:
        entries = batch if pending is None else pa.concat_batches([pending, batch])
        prefixes = entries["prefix"]
        is_boundary = pc.not_equal(prefixes[1:], prefixes[:-1]).to_numpy(
            zero_copy_only=False
        )
        starts = np.append(0, np.flatnonzero(is_boundary) + 1)
        pending = entries[starts[-1] :]
        if len(starts) > 1:
            yield _aggregate_neighbours(entries[: starts[-1]], starts[:-1])
    if pending is not None and len(pending):
        yield _aggregate_neighbours(pending, np.zeros(1, int))


def _aggregate_neighbours(
    entries: pa.RecordBatch, starts: np.ndarray
) -> pa.RecordBatch:
    """Return the neighbour count and minimum neighbour rank (``best``) for each entry with neighbours in its range."""
    rank = entries["rank"].to_numpy()
    skips = entries["skips"].to_numpy()
    range_sizes = np.diff(starts, append=len(rank))

    def count_in_range(mask: np.ndarray) -> np.ndarray:
        return np.repeat(np.add.reduceat(mask, starts, dtype=np.int64), range_sizes)

    def min_rank_in_range(mask: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.minimum.reduceat(np.where(mask, rank, _NO_NEIGHBOUR_RANK), starts),
            range_sizes,
        )

    is_shorter = skips == _NOTHING
    is_longer = skips != _NOTHING
    is_deletion = skips == _LETTER
    min_longer_rank = min_rank_in_range(is_longer)
    substitution_rank = np.where(
        rank == min_longer_rank,
        min_rank_in_range(is_longer & (rank != min_longer_rank)),
        min_longer_rank,
    )
    deletion_rank = np.where(
        is_deletion, min_rank_in_range(is_shorter), _NO_NEIGHBOUR_RANK
    )
    n_near = np.where(
        is_shorter,
        count_in_range(is_deletion),
        count_in_range(is_longer) - 1 + is_deletion * count_in_range(is_shorter),
    )
    best_rank = np.where(
        is_shorter,
        min_rank_in_range(is_deletion),
        np.minimum(substitution_rank, deletion_rank),
    )
    return pa.record_batch(
        [rank, n_near, best_rank], ["rank", "n_near", "best"]
    ).filter(n_near > 0)


def _resolve_roots(variants_df: DataFrame, ratio: int, scratch: Scratch) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Counts grow by a factor of at least ``ratio`` at each ``form`` link, which bounds the chain length.
    Each iteration halves the remaining distance to the root.
    """
    (max_count,) = variants_df.agg(F.max("form_n")).first()
    max_chain_length = math.ceil(math.log(max_count or 1, ratio))
    roots_df = variants_df.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    for _ in range(max(max_chain_length - 1, 0).bit_length()):
        joined_df = lookup_join(
            roots_df, roots_df.toDF("root", "beyond").hint("merge"), ["root"]
        )
        roots_df = scratch.table(
            joined_df.select("word", coalesce("beyond", "root").alias("root"))
        )
    return roots_df
