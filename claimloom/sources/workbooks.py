"""Read worksheets from .xlsx workbooks as typed DataFrames.

A workbook is a non-splittable compressed archive whose sheets hold at most about a million rows, so each workbook
is parsed into rows of cells by a single task. Header detection, column matching and type casting are done in SQL.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from claimloom.functions.dates import EXCEL_EPOCH, iso_date, try_add_days, sheet_date
from claimloom.functions.logic import literal
from claimloom.functions.numbers import read_amount, read_integer
from claimloom.functions.text import without_white_space
from claimloom.operators.columns import aggregate, extend, project
from claimloom.sources import xlsx
from claimloom.sources.deliveries import header_position
from claimloom.sources.schemas import BIGINT, DATE, INT, MONEY
from claimloom.sources.storage import materialize
from claimloom.sources.tables import InputError, require_location

SHEET_KEYS = ["file_name", "sheet_no"]

# Offset in days between Excel's 1900 and 1904 date systems.
_DAYS_TO_1904 = 1462
_ROWS_PER_BATCH = 5000
_SHEET_ROWS_SCHEMA = (
    "file_name string, sheet_no int, worksheet string, from_1904 boolean, line_no long, "
    "cells array<struct<kind: string, value: string>>, fault string"
)

cloudpickle.register_pickle_by_value(xlsx)


@dataclass(frozen=True)
class Workbooks:
    """A workbook or directory of .xlsx files, and the ``sheets`` to read from each, by name or 1-based position."""

    location: str
    sheets: tuple[str | int, ...] = (1,)


class Worksheets:
    """Reader for the selected worksheets of a set of workbooks. Each sheet's first non-empty row is its header."""

    def __init__(
        self,
        spark: SparkSession,
        source: Workbooks,
        wordings: Mapping[str, str] | None = None,
    ):
        """Load the sheets, raising an ``InputError`` if a workbook is unreadable or is missing a requested sheet.

        See ``header_position`` for ``wordings``.
        """
        require_location(spark, source.location)
        raw_df = materialize(_read_sheet_rows(spark, source))
        has_value = r"exists(cells, cell -> btrim(cell.value, ' \t') != '')"
        non_empty_line_no = f"if({has_value}, line_no, NULL)"
        header_aggs = {
            "header_no": f"min({non_empty_line_no})",
            "cells": f"min_by(cells, {non_empty_line_no})",
        }
        headers_df = aggregate(
            raw_df, [*SHEET_KEYS, "worksheet"], **header_aggs, fault="min(fault)"
        )
        names_expr = f"transform(cells, cell -> {without_white_space('cell.value')})"
        self.headers = materialize(extend(headers_df, names=names_expr).drop("cells"))
        self._rows = raw_df.where(has_value)
        self._wordings = wordings
        self._location = source.location
        first_error = self.headers.selectExpr(
            "min(struct(fault IS NULL, file_name, fault))"
        ).first()[0]
        if first_error is None:
            raise InputError(f"{source.location}: there is no workbook")
        if first_error.fault:
            raise InputError(
                f"{first_error.file_name} in {source.location}: {first_error.fault}"
            )

    def require_columns(self, columns: Sequence[str]) -> None:
        """Raise an ``InputError`` for the first sheet missing any of ``columns``, listing the missing ones."""
        missing_exprs = ", ".join(
            f"if({header_position(name, self._wordings)} >= 0, NULL, '{name}')"
            for name in columns
        )
        invalid_sheets_df = extend(
            self.headers, missing=f"concat_ws(', ', {missing_exprs})"
        ).where("missing != ''")
        for sheet in invalid_sheets_df.orderBy(*SHEET_KEYS).take(1):
            sheet_label = f"worksheet {sheet.worksheet!r} of {sheet.file_name} in {self._location}"
            raise InputError(f"{sheet_label}: missing columns {sheet.missing}")

    def rows(self, schema: StructType) -> DataFrame:
        """Return data rows cast to ``schema``, preceded by ``file_name``, ``sheet_no``, ``worksheet`` and ``line_no``.

        Strings are trimmed of spaces and tabs and become null if empty; 'NA' is preserved. Unparseable values, error
        cells and missing columns are null. In date columns and string columns named ``*_date``, numbers are treated
        as Excel serial dates. In those string columns, serial dates and date cells are formatted as dd/MM/yyyy.
        """
        metadata_columns = [*SHEET_KEYS, "worksheet", "line_no"]
        positions = {
            f"_at_{name}": header_position(name, self._wordings)
            for name in schema.names
        }
        layouts_df = project(
            self.headers, [*SHEET_KEYS, "header_no", *positions], **positions
        )
        cell_exprs = {name: f"get(cells, _at_{name})" for name in schema.names}
        data_df = extend(
            self._rows.join(layouts_df, SHEET_KEYS).where("line_no > header_no"),
            **cell_exprs,
        )
        text_exprs = {
            column.name: _cell_to_text(column.name, column.dataType)
            for column in schema
        }
        parsers = {
            DATE: sheet_date,
            MONEY: _parse_money,
            INT: read_integer,
            BIGINT: "try_cast({} AS bigint)".format,
        }
        cast_exprs = {
            column.name: parsers[column.dataType](column.name)
            for column in schema
            if column.dataType in parsers
        }
        return project(
            extend(data_df, **text_exprs),
            [*metadata_columns, *schema.names],
            **cast_exprs,
        )


def _cell_to_text(column: str, data_type: DataType) -> str:
    """Return SQL that formats a cell as it would appear in a CSV column of this name and type."""
    if data_type == DATE or column.endswith("_date"):
        days_expr = f"try_cast(floor(try_cast({column}.value AS double)) AS int) + if(from_1904, {_DAYS_TO_1904}L, 0L)"
        number_expr = _format_day_first(
            try_add_days(literal(EXCEL_EPOCH), f"({days_expr})")
        )
    elif data_type == MONEY:
        number_expr = f"string(try_cast({column}.value AS decimal(18,2)))"
    else:
        formatted_expr = (
            f"format_number(try_cast({column}.value AS double), '0.{'#' * 30}')"
        )
        number_expr = (
            rf"if({column}.value RLIKE r'^-?\d+\z', {column}.value, {formatted_expr})"
        )
    date_expr = _format_day_first(iso_date(f"left({column}.value, 10)"))
    text_expr = rf"nullif(btrim({column}.value, ' \t'), '')"
    return f"CASE {column}.kind WHEN 'number' THEN {number_expr} WHEN 'date' THEN {date_expr} ELSE {text_expr} END"


def _format_day_first(date_expr: str) -> str:
    return f"date_format({date_expr}, 'dd/MM/yyyy')"


def _parse_money(text: str) -> str:
    return rf"if({text} RLIKE r'^-?\d+\.\d\d\z', try_cast({text} AS decimal(18,2)), {read_amount(text)})"


def _read_sheet_rows(spark: SparkSession, source: Workbooks) -> DataFrame:
    """Read the rows of the selected sheets, plus one placeholder row per sheet and one row per error (``fault``).

    Workbooks in partition directories such as ``month=7`` are also read; their ``file_name`` includes that path.
    """
    schema = StructType.fromDDL(_SHEET_ROWS_SCHEMA)
    requested_sheets = source.sheets
    row_type = pa.struct(to_arrow_schema(schema))

    def parse_workbook(file_name: str, content: bytes):
        try:
            workbook = xlsx.Workbook(content)
            selected_indices = set()
            index_by_sheet = {
                key: index
                for index, name in enumerate(workbook.sheet_names)
                for key in (name, index + 1)
            }
            for sheet in requested_sheets:
                if sheet in index_by_sheet:
                    selected_indices.add(index_by_sheet[sheet])
                else:
                    yield file_name, *[
                        None
                    ] * 5, f"there is no worksheet {sheet!r}, only {workbook.sheet_names}"
            for index in sorted(selected_indices):
                metadata = (
                    file_name,
                    index + 1,
                    workbook.sheet_names[index],
                    workbook.from_1904,
                )
                yield *metadata, None, None, None
                yield from (
                    (*metadata, line_no, cells, None)
                    for line_no, cells in workbook.rows(index)
                )
        except (BadZipFile, LookupError, ParseError, ValueError) as error:
            yield file_name, *[None] * 5, f"it is not a readable workbook ({error})"

    def parse_partition(batches):
        for file in (file for batch in batches for file in batch.to_struct_array()):
            for rows in batched(parse_workbook(**file.as_py()), _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    # Skip the '~$...' lock files that spreadsheet programs create next to open workbooks.
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "[!~]*.[xX][lL][sS][xX]")
        .load(source.location)
    )
    partition_depth = len(
        files_df.drop("path", "modificationTime", "length", "content").columns
    )
    workbooks_df = files_df.selectExpr(
        f"substring_index(path, '/', -{partition_depth + 1}) AS file_name", "content"
    )
    return workbooks_df.mapInArrow(parse_partition, schema)
