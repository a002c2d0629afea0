"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
return the columns of ``documents``. The first stage drops null and blank texts, and the second drops
duplicate rows. Extra columns, regardless of name, are passed through until packing. Every stage
processes texts of any length without truncation and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_count, size, when

from churnmill.llm import jaccard, packing, quality, repeats, tokens
from churnmill.llm.decontamination import ContainmentSearch
from churnmill.llm.scratch import Scratch, materialize_table
from churnmill.session import new_scratch_path
from churnmill.sources.datasets import read_table

# Minimum duplicate passage length: well under fifty words, but longer than a boilerplate sentence or two.
REPEAT_BYTES = 200
SEQUENCE_TOKENS = 1024


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null texts) or whose source has mostly failing documents."""
    return quality.filter_by_quality(docs, host_column="source")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of documents that share 80% of their five-word shingles.

    A single copy of the row with the smallest ID is kept. Null and blank texts, and rows without an ID,
    are not clustered.
    """
    return jaccard.drop_near_duplicates(docs, width=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, and drop documents that become too short.

    Documents without such a passage, including null or empty ones, are unchanged. Duplicate rows count
    as repeated passages.
    """
    deduped_df = repeats.remove_repeated_substrings(docs, min_length=REPEAT_BYTES)
    is_unchanged = size("spans") == 0
    columns = {name: col("rest")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            length("text")
        )
    valid_df = deduped_df.filter(
        is_unchanged
        | (regexp_count("text", lit(r"\S+")) >= quality.QualityRules.min_words)
    )
    return valid_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 80% of the five-word shingles of a ``benchmark`` item.

    Documents that met the threshold before passage removal and still contain part of that item are also
    dropped. Null and blank texts are kept, and duplicate rows are kept or dropped together.
    """
    search = ContainmentSearch(
        read_table(spark, sf_dir, "benchmark"), width=5, percent=80
    )
    return search.clean(docs, uncut=read_table(spark, sf_dir, "documents"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a packed sequence.

    A null or empty text yields a chunk containing only the end token. Duplicate rows are packed separately.
    """
    return packing.pack_pieces(
        tokens.tokenize_documents(docs, capacity=SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output in the shared directory."""
    docs, (*filter_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize_table(
            final_stage(spark, docs, sf_dir), new_scratch_path(spark)
        )
