"""Tests for loading .xlsx workbooks. All workbooks and their data quality issues are synthetic."""

import re
from datetime import date
from decimal import Decimal
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest

from claimloom.cli import main
from claimloom.functions.dates import EXCEL_EPOCH
from claimloom.periods import EXTERNAL_DATES
from claimloom.plans.current.payments import external_totals
from claimloom.sources.extracts import Extracts
from claimloom.sources.reports import REPORTS
from claimloom.sources.schemas import (
    BIGINT,
    DATE,
    MONEY,
    TEXT,
    WORKBOOK_PAYMENTS,
    make_schema,
)
from claimloom.sources.workbooks import Workbooks, Worksheets
from claimloom.sources.xlsx import Workbook
from tests.helpers import assert_rows_equal


class RawXml(str):
    """Cell or row XML that is written verbatim."""


def cell(value):
    if isinstance(value, RawXml):
        return value
    if isinstance(value, str):
        escaped = re.sub(
            "[\x00-\x08\x0b-\x1f]",
            lambda match: f"_x{ord(match[0]):04X}_",
            escape(value),
        )
        return f'<c t="inlineStr"><is><t>{escaped}</t></is></c>'
    number = (value - EXCEL_EPOCH).days if isinstance(value, date) else value
    return "<c/>" if value is None else f"<c><v>{number}</v></c>"


def write_workbook(path, sheets, shared_strings="", properties=""):
    """Write ``sheets`` (sheet name to rows) to an .xlsx file whose part names do not follow the tab order."""
    format_rel = '<Relationship Id="{}" Type="urn:kinds/{}" Target="{}"/>'.format
    tabs = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
        for index, name in enumerate(sheets)
    )
    rels = "".join(
        format_rel(f"r{index}", "worksheet", f"sheets/{99 - index}.xml")
        for index in range(len(sheets))
    )
    parts = {
        "_rels/.rels": f"<Relationships>{format_rel('r', 'officeDocument', 'xl/book.xml')}</Relationships>",
        "xl/_rels/book.xml.rels": f"<Relationships>{rels}{format_rel('s', 'sharedStrings', '/xl/s.xml')}</Relationships>",
        "xl/book.xml": f'<workbook xmlns="urn:main" xmlns:r="urn:links">{properties}<sheets>{tabs}</sheets></workbook>',
        "xl/s.xml": f'<sst xmlns="urn:main">{shared_strings}</sst>',
    }
    for index, rows in enumerate(sheets.values()):
        data = "".join(
            row if isinstance(row, RawXml) else f"<row>{''.join(map(cell, row))}</row>"
            for row in rows
        )
        parts[f"xl/sheets/{99 - index}.xml"] = (
            f'<worksheet xmlns="urn:main"><sheetData>{data}</sheetData></worksheet>'
        )
    with ZipFile(path, "w") as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return str(path)


def test_reads_all_cell_types(tmp_path):
    shared_strings = "<si><t>plain</t></si><si><r><t>two </t></r><r><t>styles</t></r><rPh><t>spoken</t></rPh></si>"
    row = (
        '<row r="7"><c r="B7" t="s"><v>1</v></c><c t="s"><v>0</v></c><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c>'
        '<c t="str"><f>A1</f><v>a_x000D__x005F_x000D_ &lt;_xD83D__xDE00_</v></c><c s="1"/>'
        '<c r="AB7"><f>1+1</f><v>2</v></c></row>'
    )
    write_workbook(
        tmp_path / "a.xlsx",
        {"R&D": [], "Second": [[None], RawXml(row), [1.5]]},
        shared_strings,
    )
    workbook = Workbook((tmp_path / "a.xlsx").read_bytes())
    texts = [None, "two styles", "plain", "TRUE", None, "a\r_x000D_ <😀"]
    expected_cells = [
        *(text and ("text", text) for text in texts),
        *[None] * 21,
        ("number", "2"),
    ]
    assert workbook.sheet_names == ["R&D", "Second"] and not list(workbook.rows(0))
    assert list(workbook.rows(1)) == [(7, expected_cells), (8, [("number", "1.5")])]


def test_casts_mixed_cells_to_schema_types(spark, tmp_path):
    day = date(2019, 6, 7)
    timestamp_cell = RawXml('<c t="d"><v>2019-06-07T09:30:00</v></c>')
    cases = [
        ([1, " NA\t", day, 1234.5599999999999], (1, "NA", day, Decimal("1234.56"))),
        (["2", 7001, " 43623 ", "0.005"], (2, "7001", day, Decimal("0.01"))),
        ([3.0, 1e16, "7 Jun 19", 1.25e-05], (3, "10000000000000000", day, 0)),
        (
            [2**62, 0.1, 43623.75, Decimal("9999999999999999.99")],
            (2**62, "0.1", day, Decimal("9999999999999999.99")),
        ),
        (["five", " ", timestamp_cell, "$5"], (None, None, day, None)),
        ([6, "two\r\nlines é", 1e300, 1e300], (6, "two\r\nlines é", None, None)),
        ([7], (7, None, None, None)),
    ]
    header = [" Row\nNo", "REF", "Paid On", "Amount", "Amount"]
    write_workbook(
        tmp_path / "a.xlsx",
        {"A": [[" "], header, *(cells for cells, _ in cases), ["", " "]]},
    )
    write_workbook(
        tmp_path / "b.XLSX",
        {"B": [["Paid On"], [43623 - 1462]]},
        properties='<workbookPr date1904="1"/>',
    )
    (tmp_path / "~$a.xlsx").write_text("open in a spreadsheet")
    schema = make_schema(row_no=BIGINT, benefit_id=TEXT, paid_on=DATE, amount=MONEY)
    actual_df = Worksheets(spark, Workbooks(str(tmp_path)), {"Ref": "benefit_id"}).rows(
        schema
    )
    expected = [
        ("a.xlsx", 1, "A", line_no, *values)
        for line_no, (_, values) in enumerate(cases, 3)
    ]
    assert_rows_equal(
        actual_df, [*expected, ("b.XLSX", 1, "B", 2, None, None, day, None)]
    )


def test_selects_worksheets_by_name_or_position_without_duplicates(spark, tmp_path):
    rows = [WORKBOOK_PAYMENTS.names, [5], [5]]
    path = write_workbook(
        tmp_path / "a.xlsx", {"Notes": [["Read me"]], "July": rows, "2019": rows[:2]}
    )
    sheet_args = ["--sheet=2", "--sheet=July", "--sheet=2019"]
    main(
        ["load-workbooks", "--workbooks", path, *sheet_args, "--output", str(tmp_path)]
    )
    loaded_df = spark.read.parquet(f"{tmp_path}/workbook_payments.parquet")
    assert_rows_equal(
        loaded_df.select("source", "row_no"), [("July", 5), ("July", 5), ("2019", 5)]
    )


def test_manual_reports_from_workbooks_match_parquet_tables(spark, sample, tmp_path):
    names = [
        "claim_types",
        "outcomes",
        "key_map",
        "regulator1",
        "sheet_payments",
        "external_payments",
        "membership",
    ]

    def get_rows(report, table):
        report_rows = [
            row for row in table.to_pylist() if report.tag.items() <= row.items()
        ]
        report_rows.sort(key=lambda row: row.get("row_no", 0))
        return [[row[column] for column in report.columns] for row in report_rows]

    stored = {
        name: get_rows(
            REPORTS[name], pq.read_table(f"{sample}/{REPORTS[name].table}.parquet")
        )
        for name in names
    }
    sheets = {name: [REPORTS[name].columns, *rows] for name, rows in stored.items()}
    path = write_workbook(tmp_path / "kept.xlsx", sheets)
    extracts = Extracts(
        spark, sample, workbooks={name: Workbooks(path, (name,)) for name in names}
    )
    extracts.check({REPORTS[name].table for name in names})
    for name, rows in stored.items():
        actual = get_rows(REPORTS[name], extracts[REPORTS[name].table].toArrow())
        expected = [
            [
                value.strip(" \t") or None if isinstance(value, str) else value
                for value in row
            ]
            for row in rows
        ]
        expected = [row for row in expected if row != [None] * len(row)]
        assert_rows_equal(actual, expected)
        assert (
            actual == expected or "row_no" not in extracts[REPORTS[name].table].columns
        )


def test_payments_include_sheet_name_and_parse_date_cells(spark, tmp_path):
    day = date(2019, 8, 1)
    external_columns = REPORTS["external_payments"].columns
    sheets = {
        "July & Aug": [REPORTS["sheet_payments"].columns[1:], ["B1", day, None, 5]],
        "Paid": [external_columns],
    }
    sheets["Paid"].append([9001, "PAID", day, "2/08/2019", day, 7, 0.5])
    path = write_workbook(tmp_path / "a.xlsx", sheets)
    sources = {
        "sheet_payments": Workbooks(path),
        "external_payments": Workbooks(path, ("Paid",)),
    }
    extracts = Extracts(spark, "nowhere", workbooks=sources)
    lines_df = extracts["payment_lines"]
    assert_rows_equal(
        lines_df.filter("source = 'sheet'").select("sheet_name", "start_date"),
        [("July & Aug", "01/08/2019")],
    )
    assert_rows_equal(
        external_totals(lines_df, EXTERNAL_DATES),
        [("9001", Decimal("7.5"), day, date(2019, 8, 2), day)],
    )
    other_extracts = Extracts(
        spark, "nowhere", workbooks={**sources, "sheet_payments": Workbooks(path, (2,))}
    )
    assert other_extracts.fingerprint(["payment_lines"]) != extracts.fingerprint(
        ["payment_lines"]
    )
