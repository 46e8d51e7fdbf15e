"""Load a run's extracts from stored tables, CSV reports, workbooks, an imported database table or a mix of these."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import iso_date, sheet_date
from claimloom.functions.logic import literal
from claimloom.operators.columns import project, union_by_name
from claimloom.operators.ordering import with_global_row_number
from claimloom.periods import ReportingDates
from claimloom.session import run_concurrently, enable_skew_join_optimization
from claimloom.sources.deliveries import Delivery
from claimloom.sources.reports import REPORTS
from claimloom.sources.schemas import (
    DATABASE_CLAIMS,
    DATE,
    EXTRACT_SCHEMAS,
    OPTIONAL_COLUMNS,
    REJECTED_LINES,
    TEXT,
    make_schema,
    get_column_types,
)
from claimloom.sources.storage import exists, fingerprint_files, materialize
from claimloom.sources.tables import InputError, empty_table, read_table
from claimloom.sources.workbooks import SHEET_KEYS, Workbooks, Worksheets

# For CSV and workbook rows, row_no = file or sheet number * _LINES_PER_FILE + line number.
_LINES_PER_FILE = 1 << 38

log = logging.getLogger(__name__)


class Extracts:
    """The input tables of a run, each lazily read once with its declared schema: ``extracts["benefits"]``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, str] | None = None,
        csv_reports: Mapping[str, str] | None = None,
        database_claims: str | None = None,
        wordings: Mapping[str, Mapping[str, str]] | None = None,
        workbooks: Mapping[str, Workbooks] | None = None,
    ):
        """Configure the extract locations without reading any data.

        Args:
            folder: the directory that contains each table as ``<name>.parquet``.
            tables: location overrides, keyed by table name.
            csv_reports: a CSV file or directory of files, keyed by name in ``REPORTS``. It replaces that
                report's stored rows. File name order determines delivery order, and quoted
                fields may contain line breaks.
            database_claims: a table written by the database import, which replaces the stored
                claim returns with source 'database'.
            wordings: header aliases per report, mapping each nonstandard header to its column name,
                e.g. ``{"closed": {"Total Paid": "amount_paid"}}``.
            workbooks: like ``csv_reports``, for reports stored in worksheets. Delivery order is
                determined by file name, sheet and row.
        """
        enable_skew_join_optimization(spark)
        self.spark = spark
        self._tables = {
            name: f"{folder}/{name}.parquet" for name in EXTRACT_SCHEMAS
        } | dict(tables or {})
        self._csv_reports = dict(csv_reports or {})
        self._workbooks = dict(workbooks or {})
        self._locations = self._csv_reports | {
            name: source.location for name, source in self._workbooks.items()
        }
        self._database_claims = database_claims
        self._wordings = dict(wordings or {})
        self._frames: dict[str, DataFrame] = {}
        self._deliveries: dict[str, Delivery] = {}
        unknown = (self._tables.keys() - EXTRACT_SCHEMAS.keys()) | (
            self._locations.keys() - REPORTS.keys()
        )
        if unknown:
            raise InputError(f"unknown tables or reports: {', '.join(sorted(unknown))}")
        if conflicts := self._csv_reports.keys() & self._workbooks.keys():
            raise InputError(
                f"given both as CSV and as a workbook: {', '.join(sorted(conflicts))}"
            )

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = self._read(table)
        return self._frames[table]

    def check(self, tables: Iterable[str]) -> None:
        """Open ``tables`` eagerly, so a missing table or column fails the job before it writes anything."""
        run_concurrently(
            self.spark, *(partial(self.__getitem__, table) for table in tables)
        )

    def fingerprint(self, tables: Iterable[str]) -> str:
        """Return a fingerprint of the source locations, read options and file metadata of ``tables``."""
        locations, read_options = {}, {}
        for table in tables:
            locations[table, None] = self._tables[table]
            for name in self._reports_of(table):
                locations[table, name] = self._locations[name]
                read_options[name] = self._wordings.get(name), self._workbooks.get(name)
            if table == "claim_returns" and self._database_claims:
                locations[table, "database"] = self._database_claims
        existing_locations = [
            location for location in locations.values() if exists(self.spark, location)
        ]
        return repr(
            [locations, read_options, fingerprint_files(self.spark, existing_locations)]
        )

    def with_run_date(self, dates: ReportingDates) -> ReportingDates:
        """Return ``dates`` with the latest run date from the benefit export footers, if the exports are CSV files.

        Raises ``InputError`` if they are CSV files and neither a footer nor ``dates`` provides a run date.
        """
        if "benefits" not in self._csv_reports:
            return dates
        run_date = (
            self._delivery("benefits").layouts.selectExpr("max(run_date)").first()[0]
            or dates.run
        )
        if run_date is None:
            raise InputError(
                f"{self._csv_reports['benefits']}: no footer has a readable run date, and none was given"
            )
        return replace(dates, run=run_date)

    def rejected_lines(self, tables: Iterable[str]) -> DataFrame:
        """Return the malformed CSV lines that were excluded from ``tables``."""
        report_names = [
            name
            for table in tables
            for name in self._reports_of(table)
            if name in self._csv_reports
        ]
        rejected_dfs = [self._delivery(name).rejected_lines() for name in report_names]
        return union_by_name([empty_table(self.spark, REJECTED_LINES), *rejected_dfs])

    def _reports_of(self, table: str) -> list[str]:
        return [
            name
            for name in REPORTS
            if name in self._locations and REPORTS[name].table == table
        ]

    def _read(self, table: str) -> DataFrame:
        schema = EXTRACT_SCHEMAS[table]
        location = self._tables[table]
        overrides = [
            (REPORTS[name].tag, self._report_rows(name))
            for name in self._reports_of(table)
        ]
        if table == "claim_returns" and self._database_claims:
            imported_df = read_table(self.spark, self._database_claims, DATABASE_CLAIMS)
            overrides.append(({"source": "database"}, imported_df))
        source_dfs = [_align_to_extract_schema(df, table, tag) for tag, df in overrides]
        tags = [tag for tag, _ in overrides]
        if not source_dfs or (all(tags) and exists(self.spark, location)):
            stored_df = read_table(
                self.spark, location, schema, OPTIONAL_COLUMNS.get(table, ())
            )
            exclusion_filters = [
                f"{column} != {literal(value)}"
                for tag in tags
                for column, value in tag.items()
            ]
            source_dfs.append(
                stored_df.filter(" AND ".join(exclusion_filters))
                if exclusion_filters
                else stored_df
            )
        elif all(tags):
            log.warning(
                "There is no %s, so %s holds only the rows of %s", location, table, tags
            )
        return union_by_name(source_dfs)

    def _delivery(self, name: str) -> Delivery:
        if name not in self._deliveries:
            location = self._csv_reports[name]
            delivery = Delivery.of_report(
                self.spark, location, name, REPORTS[name], self._wordings.get(name)
            )
            invalid_file = delivery.missing_columns(REPORTS[name]).first()
            if invalid_file:
                raise InputError(
                    f"{invalid_file.file_name} in {location}: missing columns {invalid_file.missing}"
                )
            self._deliveries[name] = delivery
        return self._deliveries[name]

    def _report_rows(self, name: str) -> DataFrame:
        """Parse and materialize a report's valid CSV lines or worksheet rows.

        Only the regulator returns have typed dates, parsed from ISO strings or, in worksheets, also from spreadsheet
        dates. A payment sheet's ``sheet_name`` defaults to its file or worksheet name.
        """
        column_types = get_column_types(REPORTS[name].schema)
        exprs = {
            column: iso_date(column)
            for column, data_type in column_types.items()
            if data_type == DATE
        }
        raw_schema = make_schema(**{**column_types, **dict.fromkeys(exprs, TEXT)})
        if name in self._workbooks:
            sheets = Worksheets(
                self.spark, self._workbooks[name], self._wordings.get(name)
            )
            sheets.require_columns(REPORTS[name].needed_columns)
            df = sheets.rows(raw_schema)
            parts_df = sheets.headers.select(*SHEET_KEYS)
            default_name_expr = "worksheet"
            exprs = {
                column: f"coalesce({iso_expr}, {sheet_date(column)})"
                for column, iso_expr in exprs.items()
            }
        else:
            df = self._delivery(name).rows(raw_schema)
            parts_df = self._delivery(name).layouts.select("file_name")
            default_name_expr = "substring_index(file_name, '/', -1)"
        exprs["row_no"] = f"part_no * {_LINES_PER_FILE} + line_no"
        exprs["sheet_name"] = f"coalesce(sheet_name, {default_name_expr})"
        numbered_df = df.join(
            with_global_row_number(parts_df, parts_df.columns, "part_no"),
            parts_df.columns,
        )
        return materialize(project(numbered_df, ["row_no", *column_types], **exprs))


def _align_to_extract_schema(
    df: DataFrame, table: str, tag: Mapping[str, str]
) -> DataFrame:
    """Align ``df`` to the schema of ``table``, adding the tag column and filling other missing columns with null."""
    schema = EXTRACT_SCHEMAS[table]
    default_exprs = {
        column.name: f"CAST({literal(tag.get(column.name))} AS {column.dataType.simpleString()})"
        for column in schema
        if column.name not in df.columns
    }
    return project(df, schema.names, **default_exprs)
