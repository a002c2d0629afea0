"""Document fingerprinting in pure Spark SQL, using a homomorphic multiset hash (Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector, and a text's fingerprint is the element-wise sum of its paragraph
vectors modulo 2**32. Fingerprints are therefore independent of paragraph order and can be updated
incrementally: inserting or deleting a paragraph adds or subtracts its vector without reading the others.
Document fingerprints also sum to the fingerprint of the corpus.

A paragraph vector has two groups of 32-bit elements, or lanes. The *digest lanes* hold its SHA-512 digests and
determine equality. The *sentence lanes* use signed feature hashing: each sentence adds 1 or -1 at a hashed
index. The angle between two such vectors estimates how much the texts overlap, which digests alone cannot show.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    flatten,
    greatest,
    least,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from churnmill.operators.keyed import lookup_join

MODULUS = 1 << 32

_LANE_DIGITS = 8
_LANES_PER_DIGEST = 16
_LINE_BREAKS = r"[\r\n]+"
_SENTENCE_END = r"[.!?。！？]+\s*"


@dataclass(frozen=True)
class MultisetHash:
    """A hashing scheme that produces fingerprints as arrays of ``width`` integers.

    Fingerprints are only compatible if they were computed with the same parameters. The default of 1,024
    digest bits rules out accidental collisions. To resist collision attacks, set ``digests`` to 32
    (Lewi et al., 2019). Similarity estimates have an error of about ``1 / sqrt(sentence_lanes)``.
    """

    digests: int = 2
    sentence_lanes: int = 128

    def __post_init__(self):
        if min(self.digests, self.sentence_lanes) < 1:
            raise ValueError(
                "A fingerprint needs a digest and a sentence lane at least."
            )

    @property
    def digest_lanes(self) -> int:
        return _LANES_PER_DIGEST * self.digests

    @property
    def width(self) -> int:
        return self.digest_lanes + self.sentence_lanes

    def of(self, text: Column) -> Column:
        """Compute the fingerprint of ``text``. The result is all zeros if it is null or has only line breaks."""
        return _evaluate_once(split_paragraphs(text), self._sum)

    def revised(
        self, fingerprint: Column, old_text: Column, new_text: Column
    ) -> Column:
        """Compute ``of(new_text)`` incrementally from the ``fingerprint`` of ``old_text``.

        Only the paragraphs from the first change to the last are hashed. If that range covers more than half
        of the old paragraphs, the new text is hashed from scratch instead, which is cheaper.
        """

        def apply_diff(
            before: Column, after: Column, prefix_len: Column, suffix_len: Column
        ) -> Column:
            deleted, inserted = (
                F.slice(side, prefix_len + 1, size(side) - prefix_len - suffix_len)
                for side in (before, after)
            )
            updated = add(
                subtract_fingerprints(fingerprint, _evaluate_once(deleted, self._sum)),
                _evaluate_once(inserted, self._sum),
            )
            return when(
                2 * (prefix_len + suffix_len) >= size(before), updated
            ).otherwise(self._sum(after))

        def diff_and_update(before: Column, after: Column) -> Column:
            def match_suffix_and_update(prefix_len: Column) -> Column:
                max_suffix_len = least(size(before), size(after)) - prefix_len
                suffix_len = least(
                    _common_prefix_length(reverse(before), reverse(after)),
                    max_suffix_len,
                )
                return _evaluate_once(
                    suffix_len,
                    lambda suffix_len: apply_diff(
                        before, after, prefix_len, suffix_len
                    ),
                )

            return _evaluate_once(
                _common_prefix_length(before, after), match_suffix_and_update
            )

        return _evaluate_once(
            split_paragraphs(old_text),
            lambda before: _evaluate_once(
                split_paragraphs(new_text), lambda after: diff_and_update(before, after)
            ),
        )

    def likeness(self, first: Column, second: Column) -> Column:
        """Estimate the Dice similarity (0 to 1) of two texts' sentences from their fingerprints.

        Equal fingerprints score 1, including those of two empty texts.
        """

        def to_signed_vector(fingerprint: Column) -> Column:
            lanes = F.slice(fingerprint, self.digest_lanes + 1, self.sentence_lanes)
            return transform(
                lanes,
                lambda lane: when(lane < MODULUS // 2, lane).otherwise(lane - MODULUS)
                * 1.0,
            )

        def dot(left: Column, right: Column) -> Column:
            return aggregate(
                zip_with(left, right, lambda a, b: a * b),
                lit(0.0),
                lambda acc, x: acc + x,
            )

        def dice(left: Column, right: Column) -> Column:
            return greatest(
                try_divide(2 * dot(left, right), dot(left, left) + dot(right, right)),
                lit(0.0),
            )

        estimate = _evaluate_once(
            to_signed_vector(first),
            lambda left: _evaluate_once(
                to_signed_vector(second), lambda right: dice(left, right)
            ),
        )
        return when(first == second, 1.0).otherwise(estimate)

    def _sum(self, paragraphs: Column) -> Column:
        """Hash each paragraph in an array and sum the resulting vectors."""
        return concat(self._digest_sum(paragraphs), self._sentence_sum(paragraphs))

    def _digest_sum(self, paragraphs: Column) -> Column:
        def hash_paragraph(paragraph: Column) -> Column:
            digests = (
                sha2(concat(lit(f"{salt}:"), paragraph), 512)
                for salt in range(self.digests)
            )
            return concat(*digests).cast("binary")

        def add_digest(acc: Column, hex_digest: Column) -> Column:
            return transform(
                acc, lambda lane, i: (lane + _parse_lane(hex_digest, i)) % MODULUS
            )

        return aggregate(
            transform(paragraphs, hash_paragraph), _zeros(self.digest_lanes), add_digest
        )

    def _sentence_sum(self, paragraphs: Column) -> Column:
        """Compute the sentence lanes by hashing sentences into two buckets per lane, one for 1 and one for -1.

        Buckets are encoded as odd numbers and sorted together with even sentinels, so the gap between
        consecutive sentinels gives each bucket's count.
        """
        num_buckets = 2 * self.sentence_lanes
        sentences = array_remove(
            flatten(transform(paragraphs, lambda p: split(p, _SENTENCE_END))), ""
        )
        bucket_codes = transform(
            sentences, lambda sentence: 2 * pmod(F.hash(sentence), lit(num_buckets)) + 1
        )
        sorted_codes = sort_array(
            concat(bucket_codes, sequence(lit(0), lit(2 * num_buckets), lit(2)))
        )
        sentinel_positions = array_compact(
            transform(sorted_codes, lambda code, i: when(code % 2 == 0, i))
        )

        def compute_net_counts(pos: Column) -> Column:
            midpoints = sequence(lit(1), lit(num_buckets - 1), lit(2))
            return transform(
                midpoints,
                lambda i: pmod(2 * pos[i] - pos[i - 1] - pos[i + 1], lit(MODULUS)),
            )

        return _evaluate_once(sentinel_positions, compute_net_counts)


def split_paragraphs(text: Column) -> Column:
    """Split ``text`` into its non-empty lines, without normalizing them. Null produces an empty array."""
    return array_remove(split(coalesce(text, lit("")), _LINE_BREAKS), "")


def add(left: Column, right: Column) -> Column:
    """Add two fingerprints, giving the fingerprint of their combined paragraphs."""
    return zip_with(left, right, lambda a, b: (a + b) % MODULUS)


def subtract_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of the paragraphs of ``left`` with those of ``right`` removed."""
    return zip_with(left, right, lambda a, b: pmod(a - b, lit(MODULUS)))


def to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string with eight digits per lane."""
    return lower(
        array_join(
            transform(fingerprint, lambda lane: lpad(F.hex(lane), _LANE_DIGITS, "0")),
            "",
        )
    )


def from_hex(hex_string: Column) -> Column:
    """Decode a fingerprint that was encoded with ``to_hex``."""
    lane_indices = sequence(lit(0), (length(hex_string) / _LANE_DIGITS).cast("int") - 1)
    return _evaluate_once(
        hex_string.cast("binary"),
        lambda digits: transform(lane_indices, lambda i: _parse_lane(digits, i)),
    )


def fingerprint_documents(
    docs_df: DataFrame,
    compare_columns: Sequence[str] = (),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    scheme: MultisetHash = MultisetHash(),
) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` (in code points) and ``fingerprint`` for each row, without a shuffle.

    ``compare_columns`` optionally lists additional text columns, such as later revisions. The output then
    includes a ``compared`` struct with one field per column, holding its ``text``, its ``fingerprint``
    (updated incrementally from that of ``text_column``) and the similarity of the two, ``likeness``.

    Null text is treated as empty, and text is never truncated. IDs pass through unchanged, duplicate rows are
    preserved, and empty input produces empty output. Other columns are ignored.
    """
    text_cols = [
        coalesce(name, lit("")).alias(f"text_{i}")
        for i, name in enumerate([text_column, *compare_columns])
    ]
    df = docs_df.select(col(id_column).alias("doc_id"), *text_cols)
    text = col("text_0")
    fingerprint = col("fingerprint")
    df = df.withColumn("fingerprint", scheme.of(text))
    comparisons = []
    for i, name in enumerate(compare_columns, 1):
        other_text = col(f"text_{i}")
        other_fingerprint = col(f"fingerprint_{i}")
        df = df.withColumn(
            f"fingerprint_{i}", scheme.revised(fingerprint, text, other_text)
        )
        similarity = scheme.likeness(fingerprint, other_fingerprint).alias("likeness")
        comparisons.append(
            struct(
                other_text.alias("text"),
                other_fingerprint.alias("fingerprint"),
                similarity,
            ).alias(name)
        )
    extra_cols = [struct(*comparisons).alias("compared")] if comparisons else []
    return df.select(
        "doc_id", length(text).cast("long").alias("n_chars"), fingerprint, *extra_cols
    )


def sum_fingerprints(
    df: DataFrame, keys: Sequence[str], scheme: MultisetHash = MultisetHash()
) -> DataFrame:
    """Sum the ``fingerprint`` column grouped by ``keys``, for example to checksum a shard or a corpus.

    Partial aggregation runs before the shuffle, so groups can be arbitrarily large. Null keys form their own
    group, null fingerprints count as zero, and duplicate rows are counted each time.
    """
    lanes_df = df.select(
        struct(*keys).alias("key"),
        posexplode(coalesce("fingerprint", _zeros(scheme.width))),
    )
    sums_df = lanes_df.groupBy("key", "pos").agg(
        (F.sum(col("col").cast("decimal(20)")) % MODULUS).cast("long").alias("n")
    )
    vectors_df = sums_df.groupBy("key").agg(
        sort_array(collect_list(struct("pos", "n")))["n"].alias("fingerprint")
    )
    return vectors_df.select("key.*", "fingerprint")


def apply_edits(
    fingerprints_df: DataFrame,
    edits_df: DataFrame,
    scheme: MultisetHash = MultisetHash(),
) -> DataFrame:
    """Return ``doc_id`` and the updated ``fingerprint`` after applying edits, without reading the full documents.

    Each edit has a ``doc_id`` and the ``inserted`` and ``deleted`` paragraphs, either of which may be null.
    Edits are commutative but not idempotent: a duplicate is applied twice. Edits with an unknown or null ID
    are ignored.
    """
    delta = subtract_fingerprints(
        scheme.of(col("inserted")), scheme.of(col("deleted"))
    ).alias("fingerprint")
    deltas_df = sum_fingerprints(
        edits_df.filter(col("doc_id").isNotNull()).select("doc_id", delta),
        ["doc_id"],
        scheme,
    )
    joined_df = lookup_join(
        fingerprints_df.select("doc_id", "fingerprint"),
        deltas_df.toDF("doc_id", "change"),
        ["doc_id"],
    )
    updated = coalesce(add(col("fingerprint"), col("change")), "fingerprint")
    return joined_df.select("doc_id", updated.alias("fingerprint"))


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``expr``, evaluating ``expr`` only once however often ``func`` references it."""
    return transform(array(expr), lambda value: func(value))[0]


def _zeros(width: int) -> Column:
    return array_repeat(lit(0).cast("long"), width)


def _parse_lane(hex_digits: Column, lane_index: Column) -> Column:
    lane_digits = substring(hex_digits, lane_index * _LANE_DIGITS + 1, _LANE_DIGITS)
    return conv(lane_digits.cast("string"), 16, 10).cast("long")


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    matches = array_append(zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False)
    return array_position(matches, False).cast("int") - 1
