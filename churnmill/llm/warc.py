"""Read and write WARC 1.1 archives with one gzip member per record.

Tasks open the archives through PyArrow, so the folder can be on any filesystem that PyArrow supports.
"""

import base64
import hashlib
import itertools
import re
import uuid
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnmill.llm.scratch import Scratch, materialize_table
from churnmill.llm.texts import SLICE_BYTES, slice_batches, encode_utf8

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
    "payload_digest string, archive string, offset long, problem string"
)

MAX_RECORD_BYTES = 256 << 20

_READ_BYTES = 1 << 16
_MAX_HEAD_BYTES = 16 << 20
# Number of recent reads to search for the start of the next member after a zlib error.
_MAX_BUFFERED_READS = 1024
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_PAGE_URN = re.compile(r"<urn:page:(-?\d+):")


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, incorrectly framed, or fails digest verification."""


class Record(NamedTuple):
    """A parsed gzip member: its byte offset, plus headers (lowercase names) and block, or an error message."""

    offset: int
    headers: dict[str, str]
    block: bytes
    problem: str | None = None


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per row to a new ``folder`` and return ``archive``, ``records`` and ``bytes``.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest ID is written as a response and the
    others as revisits of it. Exact duplicates of that row are also responses, and a row with a null ID is
    never referenced. Whitespace and control characters in URLs are percent-encoded, and a null URL is
    written as ``about:blank``. IDs must be integers. HTML is never truncated, and empty input produces no
    archives. Other columns are ignored, regardless of their names.

    Each task attempt writes its own files. The ``_manifest`` table lists only files from successful
    attempts, so orphaned files from a lost executor are never read.
    """
    pages_df = pages.select(
        col(id_column).cast("long").alias("page_id"),
        col(url_column).alias("url"),
        encode_utf8(html_column).alias("text"),
    )
    # SHA-1 collisions can be crafted, so deduplicate on SHA-256.
    pages_df = pages_df.withColumn("content", unhex(sha2("text", 256)))
    by_hash = pages_df.where(F.length("text") >= min_revisit_bytes).groupBy("content")
    duplicates_df = by_hash.agg(
        F.min("page_id").alias("original"), count("*").alias("n")
    ).where(col("n") > 1)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_fn = partial(
        _write_partition,
        folder=folder.rstrip("/"),
        date=date,
        archive_bytes=archive_bytes,
    )
    with Scratch(pages.sparkSession) as scratch:
        records_df = pages_df.join(
            scratch.table(duplicates_df.drop("n")), "content", "left"
        ).drop("content")
        return materialize_table(
            records_df.mapInArrow(write_fn, "archive string, records long, bytes long"),
            f"{folder}/_manifest",
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's ``.warc.gz`` files in an ``archive`` column. Prefer the manifest when one exists."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return files_df.select(col("path").alias("archive"))


def read_archives(
    archives: DataFrame,
    *,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the files listed in the ``archive`` column into a DataFrame with ``RECORD_SCHEMA``.

    Each task streams one file at a time, record by record. ``payload_bytes`` and ``payload_digest``
    (base32 SHA-1) describe the full payload, even for a revisit, whose own ``payload`` is null. A corrupt
    record, or one whose declared length exceeds ``max_record_bytes``, raises ``CorruptRecordError``. If
    ``strict`` is false, it is returned as a row with ``problem`` set instead. Null paths are skipped, and
    empty input produces an empty result.
    """
    spark = archives.sparkSession
    paths_df = archives.select("archive").dropna()
    num_partitions = max(spark.sparkContext.defaultParallelism, paths_df.count())
    schema = StructType.fromDDL(RECORD_SCHEMA)
    read_fn = partial(
        _read, schema=to_arrow_schema(schema), strict=strict, limit=max_record_bytes
    )
    return paths_df.repartition(num_partitions).mapInArrow(read_fn, schema)


def base32_digest(content: bytes, algorithm: str = "sha1") -> str:
    return base64.b32encode(hashlib.new(algorithm, content).digest()).decode()


def encode_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    """Encode a page as a gzip member: a revisit if ``original_id`` is another page, otherwise a response."""
    digest = base32_digest(payload)
    is_revisit = original_id is not None and original_id != page_id
    block = _HTTP_HEADER_TEMPLATE % len(payload)
    block += b"" if is_revisit else payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<urn:uuid:{uuid.uuid4()}>"
            if page_id is None
            else f"<urn:page:{page_id}:{digest}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": (
            _PLACEHOLDER_URL
            if url is None
            else re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base32_digest(block)}",
        **(
            {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": f"<urn:page:{original_id}:{digest}>",
            }
            if is_revisit
            else {}
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_bytes = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, 3, _GZIP_WBITS
    )


def read_records(
    read: Callable[[int], bytes], limit: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Decompress a stream one gzip member at a time, validating each record's framing and digests.

    A member is buffered only up to its declared Content-Length, which must not exceed ``limit``. After a
    zlib error, reading resumes at the next gzip magic number.
    """
    offset, pending, is_resyncing = 0, b"", False
    while pending := pending or read(_READ_BYTES):
        member = _GzipMemberReader(pending, read)
        try:
            try:
                record = Record(offset, *_parse_record(member.read, limit))
            except CorruptRecordError as error:
                record = Record(offset, {}, b"", str(error))
            while member.read(_READ_BYTES):
                pass
        except zlib.error as error:
            if not is_resyncing:
                yield Record(offset, {}, b"", str(error))
            buffered = b"".join(member.recent)
            skipped, pending = _skip_to_member(buffered, read)
            offset, is_resyncing = offset + member.fed - len(buffered) + skipped, True
            continue
        yield record
        pending = member.inflater.unused_data
        offset = offset + member.fed - len(pending)
        is_resyncing = False


class _GzipMemberReader:
    """Lazily decompresses a single gzip member that begins with ``initial_bytes``."""

    def __init__(self, initial_bytes: bytes, read: Callable[[int], bytes]):
        self.inflater = zlib.decompressobj(_GZIP_WBITS)
        self.recent = deque([initial_bytes], _MAX_BUFFERED_READS)
        self.fed = len(initial_bytes)
        self._pending, self._read = initial_bytes, read

    def read(self, size: int) -> bytes:
        """Return the next ``size`` decompressed bytes, or fewer at the end of the member."""
        chunks = []
        while size > 0 and not self.inflater.eof:
            chunks.append(self.inflater.decompress(self._pending, size))
            self._pending, size = self.inflater.unconsumed_tail, size - len(chunks[-1])
            if not (chunks[-1] or self._pending or self.inflater.eof):
                self._pending = self._read(_READ_BYTES)
                if not self._pending:
                    raise zlib.error("the archive ends inside a record")
                self.recent.append(self._pending)
                self.fed += len(self._pending)
        return b"".join(chunks)


def _skip_to_member(data: bytes, read: Callable[[int], bytes]) -> tuple[int, bytes]:
    """Return the offset of the next gzip magic number from the start of ``data``, and the bytes from there on."""
    skipped, data = 1, data[1:]
    while (position := data.find(_GZIP_MAGIC)) < 0:
        chunk = read(_READ_BYTES)
        if not chunk:
            return skipped + len(data), b""
        tail = data[1 - len(_GZIP_MAGIC) :]
        skipped = skipped + len(data) - len(tail)
        data = tail + chunk
    return skipped + position, data[position:]


def _fields(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines that start with whitespace."""
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_record(
    read: Callable[[int], bytes], limit: int
) -> tuple[dict[str, str], bytes]:
    buffer = read(_READ_BYTES)
    if not buffer.startswith(b"WARC/"):
        raise CorruptRecordError("no WARC version line")
    while _BLANK_LINE not in buffer:
        if len(buffer) > _MAX_HEAD_BYTES or not (chunk := read(len(buffer))):
            raise CorruptRecordError("the header does not end")
        buffer += chunk
    header_bytes, _, body = buffer.partition(_BLANK_LINE)
    headers = _fields(header_bytes)
    length = _parse_int(headers.get("content-length"))
    if length is not None and length > limit:
        raise CorruptRecordError(f"Content-Length exceeds the limit of {limit} bytes")
    # Read one extra byte to detect trailing data in the member.
    body += read((length or 0) + len(_BLANK_LINE) + 1 - len(body))
    if length is None or body[length:] != _BLANK_LINE:
        raise CorruptRecordError("Content-Length does not frame the block")
    block = body[:length]
    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(
            headers, "warc-payload-digest", _split_http_block(headers, block)[1]
        )
    return headers, block


def _verify_digest(headers: dict[str, str], field: str, content: bytes) -> None:
    """Verify ``content`` against a base32 or hexadecimal digest header. Unknown algorithms are skipped."""
    algorithm, _, expected = headers.get(field, "").partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        digest = hashlib.new(algorithm, content).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise CorruptRecordError(f"{field} does not match")


def _split_http_block(headers: dict[str, str], block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP header (empty for non-HTTP blocks) and payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return b"", block
    http_header, _, payload = block.partition(_BLANK_LINE)
    return http_header, payload


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"[0-9]{1,18}", text) else None


def _parse_page_id(urn: str | None) -> int | None:
    match = _PAGE_URN.match(urn or "")
    return int(match[1]) if match else None


def _row(record: Record, archive: str) -> dict:
    row = {"archive": archive, "offset": record.offset, "problem": record.problem}
    if record.problem:
        return row
    headers = record.headers
    http_header, payload = _split_http_block(headers, record.block)
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers.get("warc-type") == "revisit":
        row |= {"payload_bytes": _parse_int(_fields(http_header).get("content-length"))}
        row |= {"payload_digest": digest if algorithm.lower() == "sha1" else None}
    else:
        row |= {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": base32_digest(payload),
        }
    url = headers.get("warc-target-uri", _PLACEHOLDER_URL)
    return row | {
        "page_id": _parse_page_id(headers.get("warc-record-id")),
        "url": None if url == _PLACEHOLDER_URL else url,
        "record_type": headers.get("warc-type"),
        "refers_to": _parse_page_id(headers.get("warc-refers-to")),
    }


def _resolve_filesystem(archive: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the filesystem and path. Spark leaves URI paths unescaped, but PyArrow expects them percent-encoded."""
    uri_match = re.fullmatch(r"(\w+:(?://[^/]*)?)(/.*)", archive, re.S)
    return pyarrow.fs.FileSystem.from_uri(
        uri_match[1] + quote(uri_match[2]) if uri_match else archive
    )


def _read(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, strict: bool, limit: int
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for archive in itertools.chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        filesystem, path = _resolve_filesystem(archive)
        with filesystem.open_input_stream(path, compression=None) as stream:
            for record in read_records(stream.read, limit):
                if strict and record.problem:
                    raise CorruptRecordError(
                        f"{archive} at byte {record.offset}: {record.problem}"
                    )
                rows.append(_row(record, archive))
                batch_bytes += len(record.block) + 512
                if batch_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    members = (
        encode_record(*page, date)
        for batch, payloads in slice_batches(batches)
        for page in zip(
            batch["page_id"].to_pylist(),
            batch["url"].to_pylist(),
            payloads,
            batch["original"].to_pylist(),
        )
    )
    for first_member in members:
        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        num_records, num_bytes = _write_archive(
            archive, itertools.chain([first_member], members), archive_bytes
        )
        yield pa.record_batch(
            {"archive": [archive], "records": [num_records], "bytes": [num_bytes]}
        )


def _write_archive(
    archive: str, members: Iterable[bytes], limit: int
) -> tuple[int, int]:
    """Write members to a temporary file until it reaches ``limit`` bytes, then rename it once complete."""
    filesystem, path = _resolve_filesystem(archive)
    filesystem.create_dir(path.rpartition("/")[0])
    num_records = num_bytes = 0
    with filesystem.open_output_stream(
        f"{path}.open", compression=None, buffer_size=1 << 20
    ) as stream:
        for member in members:
            stream.write(member)
            num_records, num_bytes = num_records + 1, num_bytes + len(member)
            if num_bytes >= limit:
                break
    filesystem.move(f"{path}.open", path)
    return num_records, num_bytes
