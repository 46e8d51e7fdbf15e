"""Distributed line-by-line parsing of CSV files with preambles, footers and varying headers.

A delivery is a table of physical lines: ``file_name``, ``line_no`` and ``line``. The part of a file name
before the first '/' is its folder, which identifies the report. Lines are parsed independently, so an
unbalanced quote corrupts only its own line, and a file of any size can be split across tasks.
Where quoted fields may contain line breaks, ``read_records`` first merges each multiline record into one line.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from claimloom.functions.dates import day_first
from claimloom.functions.logic import case_when, literal, null_safe_isin, recode
from claimloom.functions.numbers import read_amount, read_integer
from claimloom.functions.text import missing_as_null, without_white_space
from claimloom.operators.columns import (
    aggregate,
    extend,
    with_column_no_pushdown,
    project,
    union_by_name,
)
from claimloom.operators.picking import top_n_per_key
from claimloom.sources.records import (
    read_lines,
    read_records,
    split_fields,
    unescape_field,
)
from claimloom.sources.reports import DELIVERED_REPORTS, FOOTER_LINES, ReportSpec
from claimloom.sources.schemas import BIGINT, DATE, INT, MONEY, REJECTED_LINES
from claimloom.sources.storage import exists, materialize
from claimloom.sources.tables import require_location

FOLDER = "substring_index(file_name, '/', 1)"

# Captures the last date-like token (digits/digits/digits) preceded by a space.
_RUN_DATE = r"(?s)^.* (\d+/\d+/\d+)"

_PARSERS = {
    DATE: day_first,
    MONEY: read_amount,
    INT: read_integer,
    BIGINT: "try_cast({} AS bigint)".format,
}


def _parse_as_type(expr: str, data_type: DataType) -> str:
    return _PARSERS.get(data_type, missing_as_null)(expr)


def filter_by_folders(lines: DataFrame, *folders: str) -> DataFrame:
    """Filter to lines from files in ``folders``, using a condition that supports Parquet predicate pushdown."""
    predicates = (
        f"file_name = {literal(name)} OR startswith(file_name, {literal(name + '/')})"
        for name in folders
    )
    return lines.filter(" OR ".join(predicates))


def read_delivered_lines(
    spark: SparkSession, location: str, folders: Sequence[str]
) -> DataFrame:
    """Read lines from the ``folders`` that exist under ``location``; at least one must exist."""
    folders_to_read = [
        folder for folder in folders if exists(spark, f"{location}/{folder}")
    ] or folders
    require_location(spark, f"{location}/{folders_to_read[0]}")
    return union_by_name(
        read_lines(spark, f"{location}/{folder}", folder) for folder in folders_to_read
    )


def header_position(column: str, wordings: Mapping[str, str] | None = None) -> str:
    """Return a SQL expression for the index of ``column`` in the whitespace-free header ``names``, or -1.

    Matching ignores case and whitespace, so 'Gross Amount' matches gross_amount.
    ``wordings`` maps header aliases to column names.
    """
    header_to_column = dict.fromkeys([column, column.replace("_", "")], column)
    header_to_column |= {
        "".join(header.lower().split()): target
        for header, target in (wordings or {}).items()
    }
    matches_column = null_safe_isin(
        "lower(name)",
        [header for header, target in header_to_column.items() if target == column],
    )
    return f"int(array_position(transform(names, name -> {matches_column}), true) - 1)"


class Delivery:
    """Delivered files, separated into preamble, header, data lines and footer."""

    def __init__(
        self,
        lines: DataFrame,
        reports: Mapping[str, ReportSpec] = DELIVERED_REPORTS,
        wordings: Mapping[str, str] | None = None,
    ):
        """``reports`` maps each folder to its layout; files in other folders are treated as plain CSV.

        ``wordings`` maps header aliases to column names; see ``header_position``.
        """
        self._wordings = wordings
        preamble_lengths = {
            name: report.preamble for name, report in reports.items() if report.preamble
        }
        self._lines = lines
        self._is_content = f"line != '' AND (line_no <= {recode(FOLDER, preamble_lengths, 'NULL')}) IS NOT TRUE"
        self._footer_folders = [
            name for name, report in reports.items() if report.footer
        ]
        self._positional_folders = [
            name for name, report in reports.items() if report.by_position
        ]

    @classmethod
    def of_report(
        cls,
        spark: SparkSession,
        location: str,
        name: str,
        report: ReportSpec,
        wordings: Mapping[str, str] | None = None,
    ) -> "Delivery":
        """Read one report's files from ``location``, using ``name`` as their folder. Quoted fields may span lines."""
        require_location(spark, location)
        return cls(
            read_records(spark, location, name, report.preamble),
            {name: report},
            wordings,
        )

    def headers(self) -> DataFrame:
        """Return one row per file with the line number (``header_no``) and column ``names`` of its header.

        The header is the first non-empty line after the preamble. Whitespace is removed from ``names``,
        which is null if the header is missing or cannot be parsed.
        """
        content_line_no = f"if({self._is_content}, line_no, NULL)"
        header_lines = aggregate(
            self._lines,
            ["file_name"],
            header_no=f"min({content_line_no})",
            header=f"min_by(line, {content_line_no})",
        )
        names_expr = f"transform({split_fields('header')}, name -> {without_white_space(unescape_field('name'))})"
        return header_lines.selectExpr(
            "file_name", f"{FOLDER} AS folder", "header_no", f"{names_expr} AS names"
        )

    @cached_property
    def layouts(self) -> DataFrame:
        """``headers`` with each file's ``header_fields``, first footer line ``footer_no`` and ``run_date``.

        Materialized so that Spark has accurate size statistics and can broadcast it instead of shuffling the lines.
        """
        footer_expr = "filter(_tail, line -> line.line_no > header_no)"
        run_date_text = f"regexp_extract(get(_footer, 1).line, r'{_RUN_DATE}', 1)"
        files = extend(self._with_last_lines(self.headers()), _footer=footer_expr)
        return materialize(
            project(
                extend(files, _run_text=run_date_text),
                [
                    "file_name",
                    "folder",
                    "header_no",
                    "names",
                    "header_fields",
                    "footer_no",
                    "run_date",
                ],
                header_fields="array_size(names)",
                footer_no="array_min(_footer.line_no)",
                run_date=day_first("_run_text"),
            )
        )

    def _with_last_lines(self, files: DataFrame) -> DataFrame:
        """Add ``_tail``: the last ``FOOTER_LINES`` content lines of each file with a footer, in reverse order."""
        if not self._footer_folders:
            return extend(
                files,
                _tail="CAST(NULL AS array<struct<line_no: bigint, line: string>>)",
            )
        content_lines = filter_by_folders(self._lines, *self._footer_folders).filter(
            self._is_content
        )
        last_lines = top_n_per_key(
            content_lines, ["file_name"], "line_no DESC", FOOTER_LINES, "_from_end"
        )
        tails = aggregate(
            last_lines,
            ["file_name"],
            _tail="sort_array(collect_list(struct(line_no, line)), false)",
        )
        return files.join(tails, "file_name", "left")

    def data_lines(self, **per_file_exprs: str) -> DataFrame:
        """Return the lines between header and footer, with their ``fields`` and a rejection ``reason`` if malformed.

        ``per_file_exprs`` adds columns that are computed once per file from its layout.
        """
        layout_columns = [
            "file_name",
            "folder",
            "header_no",
            "header_fields",
            "footer_no",
            *per_file_exprs,
        ]
        lines = (
            self._lines.filter("line != ''")
            .join(project(self.layouts, layout_columns, **per_file_exprs), "file_name")
            .filter(
                "line_no > header_no AND (footer_no IS NULL OR line_no < footer_no)"
            )
        )
        rejection_rules = [
            ("header_fields IS NULL", "header"),
            ("fields IS NULL", "quotes"),
            ("array_size(fields) < header_fields", "too_few"),
            ("array_size(fields) > header_fields", "too_many"),
        ]
        return extend(
            with_column_no_pushdown(lines, "fields", split_fields("line")),
            reason=case_when(rejection_rules),
        )

    def rejected_lines(self) -> DataFrame:
        """Return the raw malformed data lines, each with its source location and first rejection reason."""
        return (
            self.data_lines()
            .filter("reason IS NOT NULL")
            .selectExpr(*REJECTED_LINES.names)
        )

    def rows(self, schema: StructType) -> DataFrame:
        """Parse valid data lines into ``schema``, preceded by ``file_name``, ``line_no``, ``folder``, ``footer_date``.

        Leading and trailing spaces and tabs are trimmed. Empty strings, 'NA', unparseable dates and numbers,
        and columns missing from a file become null.
        """
        metadata_columns = ["file_name", "line_no", "folder", "footer_date"]
        positions = {
            f"_at_{name}": self._position(name, schema.names) for name in schema.names
        }
        valid_lines = self.data_lines(footer_date="run_date", **positions).filter(
            "reason IS NULL"
        )
        text_exprs = {
            name: rf"btrim({unescape_field(f'get(fields, _at_{name})')}, ' \t')"
            for name in schema.names
        }
        typed_exprs = {
            field.name: _parse_as_type(field.name, field.dataType) for field in schema
        }
        return project(
            project(valid_lines, [*metadata_columns, *text_exprs], **text_exprs),
            [*metadata_columns, *typed_exprs],
            **typed_exprs,
        )

    def missing_columns(self, report: ReportSpec) -> DataFrame:
        """Return the files that have a header but lack columns required by ``report``, listed in ``missing``."""
        missing_exprs = ", ".join(
            f"if({self._position(name, report.columns)} BETWEEN 0 AND header_fields - 1, NULL, '{name}')"
            for name in report.needed_columns
        )
        files = self.layouts.filter("header_no IS NOT NULL")
        return files.selectExpr(
            "file_name", f"concat_ws(', ', {missing_exprs}) AS missing"
        ).filter("missing != ''")

    def _position(self, column: str, columns: Sequence[str]) -> str:
        """Return a SQL expression over ``layouts`` for the field index of ``column``, or -1 if it is absent."""
        header_index = header_position(column, self._wordings)
        return f"if({null_safe_isin('folder', self._positional_folders)}, {columns.index(column)}, {header_index})"
