"""Extract the main text of web pages using a conditional random field (CRF) over their leaf blocks."""

import functools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from churnmill.llm.crf import LinearChainCRF, train_crf
from churnmill.llm.html_blocks import parse_blocks
from churnmill.llm.html_layouts import generate_synthetic_pages
from churnmill.llm.texts import slice_batches, encode_utf8


def extract_main_text(
    pages_df: DataFrame,
    model: LinearChainCRF | None = None,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its length in code points (``n_chars``) for each row.

    The text consists of the blocks that ``model`` labels as main content, one per line in document order.
    Null HTML and pages without main content produce an empty string. HTML is never truncated. IDs and URLs
    pass through unchanged, including nulls and duplicates. Empty input produces empty output, and no shuffle
    is required. Other columns are ignored, so their names cannot conflict.
    """
    input_df = pages_df.select(
        col(id_column).alias("page_id"),
        col(url_column).alias("url"),
        encode_utf8(html_column).alias("text"),
    )
    extract_fn = functools.partial(_extract_batches, model=model or default_model())
    schema = input_df.withColumn("text", col("text").cast("string")).schema
    return input_df.mapInArrow(extract_fn, schema).withColumn(
        "n_chars", length("text").cast("long")
    )


def train_extractor(
    labelled_df: DataFrame,
    *,
    html_column: str = "html",
    text_column: str = "text",
    max_pages: int = 2000,
) -> LinearChainCRF:
    """Train an extraction model on pages labelled with their main text, one block per line.

    Rows with null HTML or text are dropped. At most ``max_pages`` pages are sampled, deterministically by hash.
    """
    pairs_df = labelled_df.select(
        col(html_column).alias("html"), col(text_column).alias("text")
    ).dropna()
    hashes_df = (
        pairs_df.select(xxhash64("html").alias("hash"))
        .distinct()
        .orderBy("hash")
        .limit(max_pages)
    )
    sampled_df = pairs_df.withColumn("hash", xxhash64("html")).join(
        broadcast(hashes_df), "hash"
    )
    examples_df = sampled_df.groupBy("hash").agg(F.min("html"), F.min("text"))
    return train_on_pages(examples_df.orderBy("hash").drop("hash").collect())


def train_on_pages(pages: Iterable[tuple[str, str]]) -> LinearChainCRF:
    """Train an extraction model on ``(html, main_text)`` pairs.

    A block is labelled as main content if it matches a line of the main text when rendered with none, all,
    or exactly one of its insets (inline elements that are classified separately).
    """
    examples = []
    for page_html, main_text in pages:
        blocks, main_lines, labels = (
            parse_blocks(page_html),
            set(main_text.split("\n")) - {""},
            [],
        )
        while len(labels) < len(blocks):
            block = blocks[len(labels)]
            indices = range(len(block.insets))
            masks = (
                [i in selected for i in indices]
                for selected in ((), indices, *zip(indices))
            )
            keep_mask = next(
                (mask for mask in masks if block.line(mask) in main_lines), None
            )
            labels += (
                [False] * (1 + len(indices))
                if keep_mask is None
                else [True, *keep_mask]
            )
        examples.append(([block.features for block in blocks], labels))
    return train_crf(examples)


@functools.cache
def default_model() -> LinearChainCRF:
    """Return the model trained on the built-in synthetic pages. The first call takes a few seconds to train it."""
    return train_on_pages(generate_synthetic_pages())


def extract_page_text(page_html: str | None, model: LinearChainCRF) -> str:
    """Extract the main text of a single page."""
    blocks = parse_blocks(page_html)
    labels = model.decode([block.features for block in blocks])
    lines, start = [], 0
    while start < len(blocks):
        end = start + 1 + len(blocks[start].insets)
        if labels[start] and (line := blocks[start].line(labels[start + 1 : end])):
            lines.append(line)
        start = end
    return "\n".join(lines)


def _extract_batches(
    batches: Iterator[pa.RecordBatch], model: LinearChainCRF
) -> Iterator[pa.RecordBatch]:
    for batch, pages in slice_batches(batches):
        texts = pa.array(
            [extract_page_text(page.decode(errors="replace"), model) for page in pages],
            pa.string(),
        )
        yield batch.drop_columns("text").append_column("text", texts)
