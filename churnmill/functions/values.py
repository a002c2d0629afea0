"""Row-level expressions for recoding, counting and hashing values."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    convert_timezone,
    create_map,
    from_json,
    isnull,
    least,
    lit,
    localtimestamp,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)


def recode(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in a small mapping. Unmapped values become null."""
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*entries), value)


def count_equal(columns: Iterable[str], value: object) -> Column:
    """Count the columns that equal ``value``, using null-safe comparison."""
    return reduce(
        operator.add, (col(name).eqNullSafe(value).cast("bigint") for name in columns)
    )


def string_array_literal(values: Sequence[str | None]) -> Column:
    """Build a constant array from a single literal, so the query plan stays small for long arrays."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def category_index(categories: Sequence[str | None], value: Column) -> Column:
    """Return the one-based index of ``value`` in ``categories``, or 0 if absent. Null matches a ``None`` entry."""
    null_index = categories.index(None) + 1 if None in categories else 0
    return coalesce(
        array_position(string_array_literal(categories), value.cast("string")),
        lit(null_index),
    )


def one_hot(position: Column, size: int, dtype: str) -> Column:
    """One-hot encode the one-based ``position`` as an array of length ``size``. Position 0 gives all zeros."""
    zero = lit(0).cast(dtype)
    index = position.cast("int")
    indicator = array_repeat(lit(1).cast(dtype), least(index, lit(1)))
    return concat(
        array_repeat(zero, index - 1), indicator, array_repeat(zero, size - index)
    )


def seeded_hash(key: Sequence[str], seed: int, purpose: str) -> Column:
    """Compute a seeded 64-bit hash of the key columns, independent of row order and partitioning.

    ``purpose`` salts the hash, so different purposes produce independent values.
    """
    return xxhash64(lit(f"{purpose}:{seed}"), *key)


def seeded_uniform(key: Sequence[str], seed: int, purpose: str) -> Column:
    """Scale ``seeded_hash`` to a uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(seeded_hash(key, seed, purpose), 11) / float(2**53)


def utc_now() -> Column:
    """Return the query time as a timezone-naive UTC timestamp, the format used by the logs."""
    return convert_timezone(None, lit("UTC"), localtimestamp())


def row_hash(columns: Iterable[str]) -> Column:
    """Hash the column values together with their null flags, since plain ``xxhash64`` skips nulls."""
    return xxhash64(*(part for name in columns for part in (isnull(name), name)))
