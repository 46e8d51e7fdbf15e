"""Tests for reading CSV reports and databases, and for writing outputs. All file contents are synthetic."""

import csv
import gzip
import io
from datetime import date
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from claimloom.cli import main
from claimloom.periods import DEFAULT_DATES, ReportingDates
from claimloom.sources import records
from claimloom.sources.extracts import Extracts
from claimloom.sources.records import read_lines, read_records
from claimloom.sources.reports import REPORTS
from claimloom.sources.schemas import DATABASE_CLAIMS, INT, TEXT, make_schema
from claimloom.sources.tables import InputError, read_csv, write_csv, write_table
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_rows_equal,
    read_csv_rows,
    make_extract_df,
    make_df,
    settings,
    write_extracts,
    write_report,
)


def test_line_numbers_are_preserved_across_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 2_000)]
    (tmp_path / "a 1+1.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"first\nsecond\n"))
    expected = [
        ("open/a 1+1.csv", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 3_000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines_df = read_lines(spark, str(tmp_path), "open")
    assert_rows_equal(
        lines_df,
        [*expected, ("open/b.csv.gz", 1, "first"), ("open/b.csv.gz", 2, "second")],
    )


def test_multiline_records_are_preserved_across_splits(spark, tmp_path, monkeypatch):
    rng = Random(0)
    content = 'a lone " in the preamble\n'
    expected = []
    for _ in range(400):
        record = io.StringIO()
        csv.writer(record).writerow(
            "".join(rng.choices('a,"\n\r', k=rng.randrange(4))) for _ in range(3)
        )
        expected.append((content.count("\n") + 1, record.getvalue()[:-2]))
        content += expected[-1][1] + rng.choice(["\n", "\r\n"])
    (tmp_path / "1.csv").write_bytes(content.encode())
    monkeypatch.setattr(records, "LINES_PER_STRETCH", 50)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1_500,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        records_df = read_records(spark, str(tmp_path), "open", preamble=1)
    assert_rows_equal(records_df.filter("line_no > 1").drop("file_name"), expected)


def test_export_without_run_date_requires_explicit_date(spark, empty, tmp_path):
    export_path = Path(write_report(tmp_path, empty, "benefits"))
    export_path.write_text(export_path.read_text().replace("20/12/2019", "Friday"))
    extracts = Extracts(spark, empty, csv_reports={"benefits": str(export_path)})
    explicit_dates = ReportingDates(run=date(2020, 1, 3))
    assert extracts.with_run_date(explicit_dates) == explicit_dates
    with pytest.raises(InputError, match="no footer has a readable run date"):
        extracts.with_run_date(DEFAULT_DATES)


def test_csv_reports_match_parquet_tables(spark, sample, tmp_path):
    parquet_extracts = Extracts(spark, sample)
    reports = {name: write_report(tmp_path, sample, name) for name in REPORTS}
    csv_extracts = Extracts(spark, sample, csv_reports=reports)
    tables = {report.table for report in REPORTS.values()}
    csv_extracts.check(tables)

    def normalize_rows(df):
        rows = zip(
            *(column.to_pylist() for column in df.drop("row_no").toArrow().columns)
        )
        trimmed_rows = (
            (cell.strip(" \t") if isinstance(cell, str) else cell for cell in row)
            for row in rows
        )
        return [
            tuple(None if cell in ("", "NA") else cell for cell in row)
            for row in trimmed_rows
        ]

    for table in tables:
        assert csv_extracts[table].dtypes == parquet_extracts[table].dtypes
        assert_rows_equal(
            csv_extracts[table].drop("row_no"), normalize_rows(parquet_extracts[table])
        )


def test_csv_rows_are_ordered_by_file_name_and_line(spark, tmp_path):
    (tmp_path / "2.csv").write_text("Raw Type,Claim Type\nc,\n")
    (tmp_path / "1.csv").write_text("Claim Type,Raw Type\n,a\n,b\n")
    sheets_df = Extracts(spark, "nowhere", csv_reports={"claim_types": str(tmp_path)})[
        "lookup_sheets"
    ]
    assert [row.raw_type for row in sheets_df.orderBy("row_no").collect()] == [
        "a",
        "b",
        "c",
    ]


def test_sheets_with_custom_headers_use_file_name_as_sheet_name(spark, tmp_path):
    (tmp_path / "July.csv").write_text(
        "Benefit Id,From,To,Amount,GROSS\nB1,43623,,1,2\n"
    )
    (tmp_path / "August.csv").write_text("Our  Ref,Start Date,To,Gross\nB2,,,3\n")
    header_aliases = {
        "our ref": "benefit_id",
        "From": "start_date",
        "To": "end_date",
        "Gross": "amount",
    }
    sources = {"csv_reports": {"sheet_payments": str(tmp_path)}}
    extracts = Extracts(
        spark,
        "nowhere",
        **sources,
        wordings={"sheet_payments": {**header_aliases, "Amount": "net"}},
    )
    lines_df = extracts["payment_lines"].select(
        "source", "sheet_name", "benefit_id", "start_date", "amount"
    )
    assert_rows_equal(
        lines_df,
        [
            ("sheet", "July.csv", "B1", "43623", 2),
            ("sheet", "August.csv", "B2", None, 3),
        ],
    )


def test_errors_report_missing_inputs_and_columns(spark, tmp_path):
    folder = write_extracts(tmp_path)
    location = tmp_path / "closed_claims.parquet"
    pq.write_table(pq.read_table(location).drop_columns(["product"]), location)
    assert "product" in Extracts(spark, folder)["closed_claims"].columns
    pq.write_table(pq.read_table(location).drop_columns(["cause"]), location)
    with pytest.raises(
        InputError, match="closed_claims.parquet: column cause is missing"
    ):
        Extracts(spark, folder).check(["closed_claims"])
    with pytest.raises(InputError, match="no such file"):
        Extracts(spark, f"{folder}/nowhere").check(["benefits"])
    with pytest.raises(InputError, match="unknown tables or reports: shut"):
        Extracts(spark, folder, csv_reports={"shut": folder})
    (tmp_path / "types.csv").write_text("Raw Type\nIncome\n")
    with pytest.raises(InputError, match="types.csv.*missing columns claim_type"):
        Extracts(
            spark, folder, csv_reports={"claim_types": f"{folder}/types.csv"}
        ).check(["lookup_sheets"])


def test_csv_has_plain_numbers_iso_dates_and_empty_nulls(spark, tmp_path):
    df = make_df(
        spark,
        "big double, tiny double, day date, text string",
        [(1e15, 1 / 16_000, date(2019, 6, 7), None)],
    )
    write_csv(df, f"{tmp_path}/out.csv")
    content = "".join(path.read_text() for path in tmp_path.glob("out.csv/part-*"))
    assert content == "big,tiny,day,text\n1000000000000000,0.0000625,2019-06-07,\n"


def test_special_characters_round_trip_through_external_csv_reader(spark, tmp_path):
    texts = [
        "a,b",
        'say "so"',
        "back\\",
        '\\"',
        "two\nlines",
        "crlf\r\n",
        "lone\rreturn",
        " padded\t",
        "é😀",
    ]
    write_csv(
        make_df(spark, "number int, text string", enumerate(texts)),
        f"{tmp_path}/out.csv",
    )
    assert [row["text"] for row in read_csv_rows(tmp_path)] == texts


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    with (tmp_path / "edited.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(
            [["text", "remark", "number"], ["NA", "x", "1"], ["two\nlines", "y", ""]]
        )
    df = read_csv(spark, f"{tmp_path}/edited.csv", make_schema(number=INT, text=TEXT))
    assert_rows_equal(df, [(1, None), (None, "two\nlines")])
    with pytest.raises(InputError, match="column other is missing"):
        read_csv(spark, f"{tmp_path}/edited.csv", make_schema(other=TEXT))


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for location in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_table(spark.range(1), str(location))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.fixture(scope="module")
def database(spark):
    """Create a table in an in-memory Derby database and return the JDBC URL and the source DataFrame."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    returns_df = make_extract_df(
        spark, "claim_returns", *generate_edge_case_tables(seed=2)["claim_returns"]
    )
    claims_df = returns_df.select(*DATABASE_CLAIMS.names)
    url = f"jdbc:derby:memory:test{uuid4().hex};create=true"
    claims_df.toDF(*map(str.upper, claims_df.columns)).coalesce(1).write.jdbc(
        url, "analytics"
    )
    return url, claims_df


def test_import_replaces_only_database_sourced_rows(spark, database, awkward, tmp_path):
    url, expected_df = database
    main(
        [
            "import-database",
            "--url",
            url,
            "--table",
            "analytics",
            "--output",
            str(tmp_path),
        ]
    )
    returns_df = Extracts(
        spark, awkward, database_claims=f"{tmp_path}/database_claims.parquet"
    )["claim_returns"]
    assert_rows_equal(
        returns_df.filter("source = 'database'").select(*expected_df.columns),
        expected_df,
    )
    non_database_filter = "source != 'database'"
    assert_rows_equal(
        returns_df.filter(non_database_filter),
        Extracts(spark, awkward)["claim_returns"].filter(non_database_filter),
    )
