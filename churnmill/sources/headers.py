"""Parse CSV files with varying layouts: match fields by header name, infer types and conform to a schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    count,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    min_by,
    nullif,
    posexplode,
    regexp_replace,
    transform,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from churnmill.functions.numbers import is_blank, parse_decimal, parse_integer
from churnmill.operators.keyed import broadcast_if_small, lookup_join
from churnmill.schema import ROW_ID
from churnmill.session import materialize
from churnmill.sources.datasets import create_local_df
from churnmill.sources.extracts import INFERRED_TYPES, narrowest_type, split_fields

# Maps each target type to the inferred types that cast to the same values as parsing the raw text directly.
_LOSSLESS_SOURCES = {
    "int": ("int", "bigint"),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
}


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header`` (line 1 without a byte order mark) and its column ``names``.

    Names are trimmed and lowercased, and empty names become null. Both columns are null if a file has no line 1.
    """
    is_header = F.col("line_no") == 1
    header_line = min_by(
        when(is_header, F.col("line_text")), when(is_header, F.col("line_id"))
    )
    headers_df = lines_df.groupBy("file_name").agg(
        _strip_bom(header_line).alias("header")
    )
    names = transform(
        split_fields(F.col("header")), lambda name: nullif(lower(trim(name)), lit(""))
    )
    return materialize(headers_df.withColumn("names", names))


def header_mismatches(
    headers_df: DataFrame, expected_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the files whose header is missing or differs from ``expected_columns``, with the mismatched columns.

    ``expected_columns`` defaults to the most common header. A column is reported as ``moved`` if its position
    differs among the columns shared by both headers.
    """
    if expected_columns is None:
        most_common = (
            headers_df.dropna()
            .groupBy("names")
            .count()
            .orderBy(desc("count"), "names")
            .first()
        )
        expected_columns = most_common.names if most_common else []
    expected = lit([name and name.lower() for name in expected_columns]).cast(
        "array<string>"
    )
    actual = array_compact(coalesce("names", array().cast("array<string>")))
    actual_order = array_intersect(actual, expected)
    expected_order = array_intersect(expected, actual)
    return headers_df.filter(~F.col("names").eqNullSafe(expected)).select(
        "file_name",
        isnotnull("header").alias("has_header"),
        array_except(array_compact(expected), actual).alias("missing"),
        array_except(actual, expected).alias("extra"),
        array_distinct(
            F.filter(actual, lambda name, i: array_position(actual, name) <= i)
        ).alias("repeated"),
        array_compact(
            zip_with(actual_order, expected_order, lambda x, y: when(x != y, x))
        ).alias("moved"),
    )


def parse_records_by_header(
    lines_df: DataFrame, headers_df: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Parse lines into a key column followed by one column per header name, in alphabetical order.

    The key is the line ID. It is named ``row_id``, prefixed with underscores if that collides with a header name.
    Each column gets the narrowest type that fits its values, but stays a string if a numeric type would lose
    information needed by its type in ``schema``, such as the leading zeros of 007 or whether 12 was written 12.0.

    Blank lines, repeated headers and files without a header are skipped. If a header has duplicate names, the
    first occurrence is used. The lines are scanned twice, to infer types and to convert, and are not repartitioned.
    """
    names = [
        name
        for (name,) in _count_files_per_column(headers_df)
        .select("column_name")
        .orderBy("column_name")
        .collect()
    ]
    names_array = lit(names).cast("array<string>")
    positions = transform(
        names_array, lambda name: array_position("names", name).cast("int") - 1
    )
    layouts_df = broadcast_if_small(
        headers_df.dropna().select("file_name", "header", positions.alias("places"))
    )
    records_df = lines_df.filter(~is_blank(F.col("line_text"))).join(
        layouts_df, "file_name"
    )
    records_df = records_df.filter(_strip_bom(F.col("line_text")) != F.col("header"))
    # Exploding a one-element array evaluates the split once instead of once per column.
    fields_df = records_df.withColumn(
        "fields", explode(array(split_fields(F.col("line_text"))))
    )
    aligned_df = fields_df.withColumn(
        "texts", explode(array(transform("places", lambda i: get("fields", i))))
    )
    cells_df = aligned_df.select(posexplode("texts").alias("index", "text"))
    type_ranks = dict(
        cells_df.groupBy("index")
        .agg(F.max(narrowest_type(F.col("text"))).alias("width"))
        .dropna()
        .collect()
    )
    target_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema or ()
    }
    key_col, columns = ROW_ID, []
    for index, name in enumerate(names):
        inferred_type = INFERRED_TYPES[type_ranks.get(index, -1)]
        is_lossless = (
            name not in target_types
            or inferred_type in _LOSSLESS_SOURCES.get(target_types[name], ())
        )
        columns.append(
            _convert_text(
                F.col("texts")[index], inferred_type if is_lossless else "string"
            ).alias(name)
        )
    while key_col in names:
        key_col = f"_{key_col}"
    return aligned_df.select(F.col("line_id").alias(key_col), *columns)


def conform_to_schema(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``parse_records_by_header`` output to ``row_id`` plus the columns, order and types of ``schema``.

    Missing columns are filled with null and extra columns are dropped. Values that can't be cast become null,
    so no row is dropped.
    """
    (key_col, _), *data_dtypes = parsed_df.dtypes
    source_types, columns = dict(data_dtypes), []
    for field in schema:
        name = field.name.lower()
        target_type = field.dataType.simpleString()
        value = (
            _quoted_col(name) if name in source_types else lit(None).cast(target_type)
        )
        if source_types.get(name) == "string":
            value = _convert_text(value, target_type)
        elif source_types.get(name) == "double" and target_type in ("int", "bigint"):
            value = when(value % 1 == 0, value)
        columns.append(value.try_cast(target_type).alias(field.name))
    return parsed_df.select(F.col(key_col).alias(ROW_ID), *columns)


def describe_columns(df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Profile each column of a parsed table: its data type and its file, row, non-null and distinct counts."""
    value_cols = [_quoted_col(name) for name in df.columns]
    # Adding zero normalizes -0.0 to 0.0.
    string_cols = [
        (col + 0.0 if dtype == "double" else col).cast("string")
        for col, (_, dtype) in zip(value_cols, df.dtypes)
    ]
    counts_df = (
        df.select(posexplode(array(*string_cols)).alias("index", "value"))
        .groupBy("index", "value")
        .count()
    )
    stats_df = counts_df.groupBy("index").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(isnotnull("value"), F.col("count"))).alias("filled_count"),
        count("value").alias("distinct_count"),
    )
    schema_rows = [(index, *column) for index, column in enumerate(df.dtypes)]
    schema_df = create_local_df(
        df.sparkSession, schema_rows, "index int, column_name string, data_type string"
    )
    profile_df = lookup_join(
        schema_df.join(_count_files_per_column(headers_df), "column_name"),
        stats_df,
        ["index"],
    ).fillna(0)
    return profile_df.select(
        "column_name",
        "data_type",
        "file_count",
        "row_count",
        "filled_count",
        "distinct_count",
    )


def _count_files_per_column(headers_df: DataFrame) -> DataFrame:
    names_df = headers_df.select(
        explode(array_distinct(array_compact("names"))).alias("column_name")
    )
    return names_df.groupBy("column_name").agg(count("*").alias("file_count"))


def _strip_bom(line: Column) -> Column:
    return regexp_replace(line, "^\ufeff", "")


def _quoted_col(name: str) -> Column:
    return F.col("`{}`".format(name.replace("`", "``")))


def _convert_text(text: Column, dtype: str) -> Column:
    if dtype in ("int", "bigint"):
        return parse_integer(text, dtype)
    return parse_decimal(text) if dtype == "double" else text
