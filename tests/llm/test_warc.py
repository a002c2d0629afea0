import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from churnmill.llm.warc import (
    encode_record,
    list_archives,
    read_archives,
    read_records,
    write_archives,
)
from tests.llm.corpora import prose

PAGES_SCHEMA = "page_id long, url string, html string"
DATE = "2025-01-01T00:00:00Z"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip_stores_duplicate_payloads_as_revisits(frame, tmp_path):
    long_text = prose(random.Random(1), 200_000)
    rows = [
        (5, "http://a/", "<p>é"),
        (-3, "http://b/ c\r\n", "<p>é"),
        (7, None, None),
        (8, "u", ""),
        (9, "u", long_text),
    ]
    rows += [
        (10, "u", "\r\n\r\nWARC/1.1\r\n"),
        (9, "u", long_text),
        (None, "u", "<p>é"),
    ]
    pages_df = frame(PAGES_SCHEMA, *rows).withColumn("original", lit("clash"))
    records = read_archives(
        write_archives(pages_df, str(tmp_path), archive_bytes=700)
    ).collect()
    refers_to = {5: -3, 8: 7, None: -3}
    assert Counter(
        (r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest)
        for r in records
    ) == Counter(
        (
            page_id,
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
            len((html or "").encode()),
            digest(html),
        )
        for page_id, _, html in rows
    )
    responses = {row.page_id: row for row in records if row.record_type == "response"}
    assert responses[9].payload.decode() == long_text
    assert (responses[-3].url, responses[7].url) == ("http://b/%20c%0D%0A", None)


def test_small_payloads_are_not_deduplicated_and_archives_are_valid_gzip(
    spark, frame, tmp_path
):
    write_archives(
        frame(PAGES_SCHEMA, (1, "u", "ab"), (2, "u", "ab")).coalesce(1),
        str(tmp_path),
        min_revisit_bytes=3,
    )
    assert [
        row.record_type
        for row in read_archives(list_archives(spark, str(tmp_path))).collect()
    ] == ["response"] * 2
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n")
            for path in tmp_path.glob("*.warc.gz")
        )
        == 2
    )


# These test records are intentionally corrupted.
@pytest.mark.parametrize(
    ("damage", "problem"),
    [
        (
            lambda member: gzip.compress(
                gzip.decompress(member).replace(b"second", b"SECOND")
            ),
            "digest does not match",
        ),
        (
            lambda member: gzip.compress(
                gzip.decompress(member).replace(b"second", b"second!")
            ),
            "does not frame",
        ),
        (lambda member: gzip.compress(b"something else"), "no WARC version"),
        (lambda member: member[:-6] + b"\0" * 6, "incorrect"),
    ],
)
@pytest.mark.parametrize("step", [1, 1 << 16])
def test_reports_corrupt_record_and_continues_reading(damage, problem, step):
    members = [
        encode_record(n, "u", payload, None, DATE)
        for n, payload in enumerate([b"first", b"second", b"third"])
    ]
    members[1] = damage(members[1])
    stream = io.BytesIO(b"".join(members) + members[0][:30])
    first, corrupt, third, truncated = read_records(lambda _: stream.read(step))
    assert (first.problem, third.problem, third.offset) == (
        None,
        None,
        len(members[0]) + len(members[1]),
    )
    assert (
        third.block.endswith(b"third")
        and problem in corrupt.problem
        and "ends inside" in truncated.problem
    )


@pytest.mark.parametrize(
    ("stated", "problem"), [(5, "does not frame"), (10**12, "exceeds the limit")]
)
def test_reports_decompression_bomb_with_bounded_memory(stated, problem):
    # The oversized gzip member is synthetic test data.
    gzip_bomb = gzip.compress(
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % stated + bytes(60 << 20), 1
    )
    stream = io.BytesIO(gzip_bomb + encode_record(1, "u", b"fine", None, DATE))
    tracemalloc.start()
    corrupt, valid = read_records(stream.read)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        problem in corrupt.problem
        and (valid.problem, valid.offset) == (None, len(gzip_bomb))
        and peak_bytes < 2 << 20
    )


def test_supports_paths_with_spaces_and_percent_signs(spark, frame, tmp_path):
    output_dir = f"file:{tmp_path}/my crawl %20é"
    written_archives = write_archives(frame(PAGES_SCHEMA, (1, "u", "text")), output_dir)
    assert [
        read_archives(archives).first().page_id
        for archives in (written_archives, list_archives(spark, output_dir))
    ] == [1, 1]


def test_strict_mode_raises_on_truncated_archive(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        encode_record(1, "u", b"text", None, DATE)[:-3]
    )
    archives = list_archives(spark, str(tmp_path))
    assert read_archives(archives, strict=False).first().problem
    with pytest.raises(PythonException, match="ends inside a record"):
        read_archives(archives).collect()


def test_empty_input_returns_no_records(frame, tmp_path):
    assert (
        read_archives(write_archives(frame(PAGES_SCHEMA), str(tmp_path))).collect()
        == []
    )
