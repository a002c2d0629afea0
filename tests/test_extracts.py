"""Tests for CSV extract ingestion. All input lines, valid or malformed, are synthetic."""

import csv
import io
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from churnmill.__main__ import main
from churnmill.plans.preparation import (
    ingest_by_header,
    land_extracts,
    ingest_valid_extracts,
    prepare_by_header,
    prepare_training_table,
)
from churnmill.queries import ingestion, ingestion_sql, streams_sql
from churnmill.schema import CUSTOMER_COLUMNS, EXTRACT_LINES_SCHEMA
from churnmill.sources.datasets import table_path
from churnmill.sources.extracts import (
    validate_records,
    parse_records,
    read_lines,
    stream_lines,
)
from churnmill.sources.headers import (
    conform_to_schema,
    describe_columns,
    parse_file_headers,
    header_mismatches,
    parse_records_by_header,
)
from churnmill.sources.tables import SchemaMismatchError
from churnmill.streaming.extracts import ingest_extracts, summarize_files
from tests import awkward
from tests.comparing import assert_matches_sql, run_sql, sorted_rows

THREE_STRING_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("id", "b", "c")]
)


@pytest.fixture
def lines(frame):
    return lambda texts: frame(
        EXTRACT_LINES_SCHEMA, *((n, "f", n + 2, text) for n, text in enumerate(texts))
    )


@pytest.fixture
def csv_folder(tmp_path):
    """Write the edge-case extract lines to CSV files, one of them with CRLF line endings."""
    lines_by_file = defaultdict(list)
    for line in sorted(
        awkward.tables()["extract_lines"], key=lambda line: line["line_no"]
    ):
        lines_by_file[line["file_name"]].append(line["line_text"])
    (tmp_path / "day").mkdir()
    for name, texts in lines_by_file.items():
        (tmp_path / "day" / name).write_text(
            "\n".join(texts) + "\n", newline="\r\n" if name == "b.csv" else "\n"
        )
    return str(tmp_path)


def test_csv_fields_round_trip(lines):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('a", \\#é\r\n\t', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    records.append(['"' * 30_000, "x," * 30_000, "end"])

    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    validated_df = validate_records(
        lines(map(to_csv_line, records)), THREE_STRING_SCHEMA
    )
    expected = [
        (n, *(f or None for f in record), None if record[0] else "no_id")
        for n, record in enumerate(records)
    ]
    assert sorted_rows(validated_df, "line_id", "id", "b", "c", "reason") == expected


def test_rejection_reason_is_first_failed_check(lines):
    expected_reasons = {
        'a,"b,c': "broken_quoting",
        'a,b"b,c': "broken_quoting",
        'a,"b" ,c': "broken_quoting",
        '"a""': "broken_quoting",
        "id,b,c": "repeated_header",
        '"id",b,c': None,
        'a,"b,c"': "too_few_fields",
        "a,b,c,": "too_many_fields",
        '"",b,c': "no_id",
        " ,b,c": None,
    }
    validated_df = validate_records(lines(expected_reasons), THREE_STRING_SCHEMA)
    assert sorted_rows(validated_df, "line_id", "reason") == list(
        enumerate(expected_reasons.values())
    )


def test_malformed_line_parses_as_one_record(lines):
    assert (
        parse_records(
            lines(['"open,b', "a,b,c", "", "  "]), schema=THREE_STRING_SCHEMA
        ).count()
        == 2
    )


def test_line_numbers_are_consistent_across_input_splits(spark, csv_folder, configured):
    with configured({"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_lines = sorted_rows(
            read_lines(spark, csv_folder),
            "file_name",
            "line_no",
            "line_text",
            "line_id",
        )
    source_lines = awkward.tables()["extract_lines"]
    expected = sorted(
        (line["file_name"], line["line_no"], line["line_text"]) for line in source_lines
    )
    assert [line[:3] for line in numbered_lines] == [
        (f"day/{name}", line_no, text.lstrip("\ufeff"))
        for name, line_no, text in expected
    ]
    assert len({line_id for *_, line_id in numbered_lines}) == len(expected)
    assert (
        sorted_rows(
            read_lines(spark, f"{csv_folder}/d*/*.csv"),
            "file_name",
            "line_no",
            "line_text",
            "line_id",
        )
        == numbered_lines
    )


def test_adding_a_file_preserves_train_test_assignments(workspace, csv_folder):
    before = sorted_rows(
        prepare_training_table(workspace, csv_folder, "monday").read(),
        "row_id",
        "split",
    )
    Path(csv_folder, "0 first.csv").write_text("header\nA\nB\nC\n")
    after = sorted_rows(
        prepare_training_table(workspace, csv_folder, "tuesday").read(),
        "row_id",
        "split",
    )
    assert set(before) < set(after) and len(after) == len(before) + 3


def test_fields_are_matched_by_header_name(spark, workspace, tmp_path):
    files = {
        "a.csv": "id,Amount,note\n1,2,x\n\nid,Amount,note\n2,-0.0,\n",
        "b.csv": '\ufeffid, amount ,note\n3,0,"",surplus\n',
        "c.csv": "note,,amount,id,note,big.one\n7,skipped,2.0, 4 ,second,5000000000\n",
        "d.csv": "id\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    table, report = ingest_by_header(workspace, str(tmp_path), "first")
    assert sorted_rows(spark.table(table.name), "id", "amount", "note") == [
        (1, 2, "x"),
        (2, 0, None),
        (3, 0, None),
        (4, 2, "7"),
    ]
    assert sorted_rows(
        describe_columns(
            table.read(), parse_file_headers(read_lines(spark, str(tmp_path)))
        )
    ) == [
        ("amount", "double", 3, 4, 4, 2),
        ("big.one", "bigint", 1, 4, 1, 1),
        ("id", "int", 4, 4, 4, 4),
        ("note", "string", 3, 4, 2, 2),
    ]
    assert sorted_rows(report.read()) == [
        ("c.csv", True, [], ["big.one"], ["note"], ["note", "id"]),
        ("d.csv", True, ["amount", "note"], [], [], []),
    ]
    (tmp_path / "e.csv").write_text("id\nnot a number\n")
    with pytest.raises(SchemaMismatchError):
        ingest_by_header(workspace, str(tmp_path), "second")


def test_conform_to_schema_matches_raw_text_regardless_of_inferred_types(
    workspace, tmp_path
):
    header = "Row_ID,code,months,count,price,other"
    (tmp_path / "a.csv").write_text(
        f"{header}\n7,007,12,5000000000,3,1\n8, 1 ,12.0,+4,,2\n"
    )
    declared_schema = StructType.fromDDL(
        "Code string, absent int, price double, count int, months int"
    )
    table, report = ingest_by_header(
        workspace, str(tmp_path), "first", declared=declared_schema
    )
    assert dict(table.read().dtypes) == {
        "_row_id": "bigint",
        "code": "string",
        "count": "bigint",
        "months": "string",
        "other": "int",
        "price": "int",
        "row_id": "int",
    }
    conformed_df = conform_to_schema(table.read(), declared_schema)
    assert conformed_df.drop("row_id").schema == declared_schema
    assert [row[1:] for row in sorted_rows(conformed_df)] == [
        ("007", None, 3.0, None, 12),
        (" 1 ", None, None, 4, None),
    ]
    assert sorted_rows(report.read(), "missing", "extra") == [
        (["absent"], ["row_id", "other"])
    ]


def test_conform_to_schema_casts_inferred_types_where_possible(frame):
    ingested_df = frame(
        "row_id long, code int, months double",
        (1, 7, 12.0),
        (2, None, 1.5),
        (3, 8, 1e30),
    )
    conformed_df = conform_to_schema(
        ingested_df, StructType.fromDDL("months int, code string")
    )
    assert sorted_rows(conformed_df) == [(1, 12, "7"), (2, None, None), (3, None, "8")]


def test_reordered_missing_and_duplicate_headers_match_sql(spark, workspace, tmp_path):
    rng, lines = random.Random(5), awkward.tables()["extract_lines"]
    for line in (line for line in lines if line["line_no"] == 1):
        line["line_text"] = ",".join(
            rng.sample([*CUSTOMER_COLUMNS, " Tenure ", '"a,b"', "", "row_id"], 20)
        )
    extra_lines = [
        lines[0] | {"line_no": 500},
        lines[3] | {"line_no": 1},
        lines[4],
        lines[5] | {"file_name": "headless"},
    ]
    lines += [line | {"line_id": 1000 + i} for i, line in enumerate(extra_lines)]
    data_dir = awkward.write_tables(tmp_path, {"extract_lines": lines})
    prepared_df = (
        prepare_by_header(workspace, table_path(data_dir, "extract_lines"), "first")
        .read()
        .drop("split")
    )
    assert_matches_sql(
        prepared_df.withColumnRenamed("row_id", "line_id"),
        ingestion_sql.PREPARED_BY_HEADER,
        data_dir,
    )
    assert_matches_sql(
        ingestion.csv_ingest_by_header(spark, data_dir),
        ingestion_sql.CSV_INGEST_BY_HEADER,
        data_dir,
    )
    skipped_df = workspace.table("header_mismatches").read().filter("NOT has_header")
    assert sorted_rows(skipped_df, "file_name") == [("headless",)]


def test_lifecycle_promotes_champion_with_any_column_order(spark, workspace, tmp_path):
    rng, records = random.Random(4), []
    for name in ("a.csv", "b.csv", "c.csv"):
        header = rng.sample(["customer_id", "Tenure", " contract", "CHURN", "note"], 5)
        with (tmp_path / name).open("w", newline="") as file:
            writer = csv.DictWriter(file, header)
            writer.writeheader()
            for _ in range(60):
                tenure = rng.randrange(40)
                records.append(
                    (
                        f"{len(records):04}",
                        tenure,
                        'A "long", one',
                        "Yes" if tenure < 15 else "No",
                    )
                )
                writer.writerow(
                    dict(
                        zip(
                            ["customer_id", "Tenure", " contract", "CHURN"], records[-1]
                        )
                    )
                )
    settings = '{"n_estimators": 2, "learning_rate": 1, "min_child_samples": 5, "lambda_l2": 0, "colsample_bytree": 1}'
    location_args = [
        "--workspace",
        workspace.root,
        "--database",
        workspace.database,
        "--extracts",
        str(tmp_path),
    ]
    main(
        [
            "lifecycle",
            *location_args,
            "--request",
            "monday",
            "--by-header",
            "--settings",
            settings,
        ]
    )
    scored_df = spark.table(f"{workspace.database}.predictions")
    assert (
        sorted_rows(scored_df, "customer_id", "tenure", "contract", "predictions")
        == records
    )
    assert sorted_rows(scored_df.select("model_alias", "gender").distinct()) == [
        ("Champion", None)
    ]

    (tmp_path / "0 first.csv").write_text("tenure,gender\nlong,Male\n")
    updated_df = prepare_by_header(workspace, str(tmp_path), "tuesday").read()
    stable_cols = ("row_id", "customer_id", "tenure", "split")
    assert (
        sorted_rows(updated_df.filter("gender IS NULL"), *stable_cols)
        == sorted_rows(scored_df, *stable_cols)
        and updated_df.count() == 181
    )


def test_headerless_file_is_reported_and_not_ingested(lines):
    headerless_df = lines(["a,b"])
    headers = parse_file_headers(headerless_df)
    assert sorted_rows(header_mismatches(headers), "file_name", "has_header") == [
        ("f", False)
    ]
    assert (
        describe_columns(
            parse_records_by_header(headerless_df, headers), headers
        ).collect()
        == []
    )


def test_batch_file_ingestion_matches_sql(workspace, csv_folder, awkward_dir):
    ingested_df = land_extracts(workspace, csv_folder, "first").read()
    assert_matches_sql(
        ingested_df.drop("row_id"), ingestion_sql.CSV_INGEST, awkward_dir
    )


def test_streaming_file_ingestion_matches_sql(
    spark, workspace, csv_folder, awkward_dir
):
    summary_df = summarize_files(
        ingest_extracts(workspace, stream_lines(spark, csv_folder, 2)).result()
    )
    expected = run_sql(streams_sql.STREAM_INGEST_EXTRACTS, awkward_dir).to_pylist()
    assert sorted(row[1:] for row in sorted_rows(summary_df)) == sorted(
        tuple(row.values())[1:] for row in expected
    )


def test_valid_and_quarantined_rows_account_for_all_records(workspace, awkward_dir):
    valid_table, quarantine_table = ingest_valid_extracts(
        workspace, table_path(awkward_dir, "extract_lines"), "first"
    )
    ingested_ids = sorted(
        sorted_rows(valid_table.read(), "row_id")
        + sorted_rows(quarantine_table.read(), "line_id")
    )
    expected = run_sql(
        f"WITH {ingestion_sql.SPLIT_LINES_CTE} SELECT line_id FROM split_lines ORDER BY 1",
        awkward_dir,
    )
    assert [line_id for (line_id,) in ingested_ids] == expected["line_id"].to_pylist()
