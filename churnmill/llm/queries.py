"""Queries that run each operator with its production parameters on a full table from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from churnmill.llm import (
    extraction,
    jaccard,
    licenses,
    packing,
    quality,
    repeats,
    tokens,
    toxicity,
    url_filter,
    warc,
)
from churnmill.llm.decontamination import ContainmentSearch
from churnmill.session import new_scratch_path
from churnmill.sources.datasets import create_local_df, read_table

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared license family, or ``unknown``, along with the notices found."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of ``labels``; ``held_out`` marks the other 20%."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, storing duplicate payloads as revisit records, and read them back."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"),
        new_scratch_path(spark),
        min_revisit_bytes=0,
    )
    records = warc.read_archives(archives)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token ID checksum."""
    pieces = tokens.tokenize_documents(
        read_table(spark, data_dir, "documents"), capacity=1024, end_id=2
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=1024
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return removal counts, a digest of the remainder, and the text."""
    return repeats.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "text",
        "spans",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of the five-word shingles of any benchmark item."""
    search = ContainmentSearch(
        read_table(spark, data_dir, "benchmark"), width=5, percent=80
    )
    return search.report(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and source-level checks."""
    return quality.evaluate_documents(
        read_table(spark, data_dir, "documents"), host_column="source"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% Jaccard similarity of four-word shingles."""
    return jaccard.near_duplicate_classes(
        read_table(spark, data_dir, "documents"), width=4, percent=85
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to host reputation if no rule matches."""
    rules = create_local_df(spark, URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)
