"""Read, parse and validate CSV extracts line by line.

Each line is one record even if its quoting is broken, so a malformed line can't corrupt adjacent records.
Lines are split with string functions because Spark's CSV reader doesn't expose a record's line
number, its field count, or whether its quoting was valid.
"""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftrightunsigned,
    size,
    split,
    transform,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from churnmill.functions.numbers import is_blank, parse_decimal, parse_integer
from churnmill.operators.keyed import broadcast_if_small, lookup_join
from churnmill.operators.ordered import before, scan_groups
from churnmill.schema import CUSTOMER_SCHEMA, EXTRACT_LINES_SCHEMA
from churnmill.sources.datasets import stream_parquet, stream_reader
from churnmill.sources.folders import Folder

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_VALID_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_VALID_LINE = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"
# Matches a field and its trailing comma. Group 1 captures the text inside the quotes, or the whole unquoted field.
_FIELD = rf'"?+((?<="){_QUOTED_TEXT}(?=",)|[^,]*+)"?,'

# Ordered from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the extracts at ``location`` as ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    ``location`` is a directory or glob of CSV files, or a ``.parquet`` table with these columns.
    ``file_name`` is the file's path relative to the base directory.
    """
    if _is_line_table(location):
        return spark.read.parquet(location)
    return add_line_numbers(_read_file_lines(spark, spark.read, location))


def stream_lines(
    spark: SparkSession, location: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the lines at ``location``. Callers must apply ``add_line_numbers`` to each micro-batch."""
    if _is_line_table(location):
        return stream_parquet(
            spark, location, EXTRACT_LINES_SCHEMA, max_files_per_trigger
        )
    return _read_file_lines(
        spark, stream_reader(spark, "value string", max_files_per_trigger), location
    )


def _is_line_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _read_file_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrame:
    # The base directory ends before the first path segment with a wildcard. A single file uses its basename.
    base_dir = Folder(spark, re.sub(r"/[^/]*[*?\[{].*", "", location))
    return reader.text(location, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        lit(base_dir.depth() - base_dir.is_file()).alias("folder_depth"),
        col("_metadata.file_block_start").alias("offset"),
        col("value").alias("line_text"),
    )


def _file_name() -> Column:
    """Return the file's path relative to the base directory, decoded from its percent-encoded URI."""
    segments = split(regexp_replace("path", "^[^/]*(?://[^/]*)?/", ""), "/")
    relative_path = array_join(
        F.slice(segments, col("folder_depth") + 1, size(segments)), "/"
    )
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add line numbers to raw file lines, keeping large files split across tasks and persisting no text.

    A first pass only counts the lines in each file split. ``line_id`` is a hash of the file name plus the
    line number, so it increases within a file and doesn't depend on which other files are read.
    """
    if "line_no" in lines_df.columns:
        return lines_df
    split_keys = ["path", "folder_depth", "offset"]
    lines_df = lines_df.withColumn("id", monotonically_increasing_id())
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    splits_df = scan_groups(
        splits_df, ["path"], [col("offset")], earlier=before(F.sum, "size")
    )
    splits_df = splits_df.withColumn("file_name", _file_name())
    pos_in_split = col("id") - col("first") + 1
    split_error = raise_error(
        "The files were split differently in two passes; set spark.sql.files.minPartitionNum."
    )
    line_no = when(
        pos_in_split.between(1, col("size")), col("earlier") + pos_in_split
    ).otherwise(split_error)
    return lookup_join(
        lines_df, broadcast_if_small(splits_df.fillna(0)), split_keys
    ).select(
        (shiftrightunsigned(xxhash64("file_name"), 2) + line_no).alias("line_id"),
        "file_name",
        line_no.cast("int").alias("line_no"),
        "line_text",
    )


def _is_record() -> Column:
    """Return a predicate that excludes header and blank lines."""
    return (col("line_no") != 1) & ~is_blank(col("line_text"))


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields. Empty fields become null."""
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    fields = when(line.contains('"'), regex_fields).otherwise(split(line, ",", -1))
    # Repeating this expression per column would make the generated method too large for the JVM to compile.
    return transform(
        fields, lambda field: when(field != "", replace(field, lit('""'), lit('"')))
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    # Exploding a one-element array evaluates the split once instead of inlining it into every downstream filter.
    return lines_df.filter(_is_record()).withColumn(
        "_fields", explode(array(split_fields(col("line_text"))))
    )


def _text(index: int) -> Column:
    """Return the raw field at ``index``, or null if it is empty or the line has too few fields."""
    return get("_fields", index)


def _parse_field(index: int, field: StructField) -> Column:
    parsers = {IntegerType(): parse_integer, DoubleType(): parse_decimal}
    parser = parsers.get(field.dataType)
    return (parser(_text(index)) if parser else _text(index)).alias(field.name)


def parse_records(
    lines_df: DataFrame,
    passthrough_cols: Sequence[str | Column] = (),
    schema: StructType = CUSTOMER_SCHEMA,
) -> DataFrame:
    """Parse each data line into a typed record by position. Invalid values become null; no record is dropped."""
    return _with_fields(lines_df).select(
        *passthrough_cols, *(_parse_field(i, field) for i, field in enumerate(schema))
    )


def validate_records(
    lines_df: DataFrame, schema: StructType = CUSTOMER_SCHEMA
) -> DataFrame:
    """Return each data line with its parsed record and first rejection ``reason``, or null if it is valid.

    The schema's first column is the record ID, which must not be empty.
    """
    line = col("line_text")
    field_count = size("_fields")
    parse_failures = [
        _text(index).isNotNull() & _parse_field(index, field).isNull()
        for index, field in enumerate(schema)
        if field.dataType.typeName() != "string"
    ]
    reason = (
        when(line.contains('"') & ~line.rlike(_VALID_LINE), "broken_quoting")
        .when(line == ",".join(schema.names), "repeated_header")
        .when(field_count < len(schema), "too_few_fields")
        .when(field_count > len(schema), "too_many_fields")
        .when(reduce(operator.or_, parse_failures, lit(False)), "bad_number")
        .when(_text(0).isNull(), f"no_{schema.names[0]}")
    )
    return parse_records(lines_df, [*lines_df.columns, reason.alias("reason")], schema)


def narrowest_type(text: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits ``text``, or null for null input."""
    return (
        when(text.isNull(), None)
        .when(parse_decimal(text).isNull(), INFERRED_TYPES.index("string"))
        .when(parse_integer(text, "int").isNotNull(), INFERRED_TYPES.index("int"))
        .when(parse_integer(text, "bigint").isNotNull(), INFERRED_TYPES.index("bigint"))
        .otherwise(INFERRED_TYPES.index("double"))
    )


def infer_types(
    lines_df: DataFrame, columns: Sequence[str] = tuple(CUSTOMER_SCHEMA.names)
) -> DataFrame:
    """Return the non-null count and the narrowest type that fits all values, per file and column."""
    # Keep headers and blank lines as all-null records so that every file reports every column.
    padding = array_repeat(lit(None).cast("string"), len(columns))
    fields = when(
        _is_record(),
        F.slice(concat(split_fields(col("line_text")), padding), 1, len(columns)),
    )
    cells_df = lines_df.select(
        "file_name", posexplode(coalesce(fields, padding)).alias("index", "text")
    )
    column_stats_df = cells_df.groupBy("file_name", "index").agg(
        count("text").alias("filled_count"),
        F.max(narrowest_type(col("text"))).alias("width"),
    )
    inferred_type = get(lit(list(INFERRED_TYPES)), col("width"))
    return column_stats_df.select(
        "file_name",
        (col("index") + 1).alias("column_no"),
        get(lit(list(columns)), col("index")).alias("column_name"),
        "filled_count",
        coalesce(inferred_type, lit("string")).alias("inferred_type"),
    )
