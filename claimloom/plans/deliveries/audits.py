"""Data quality audits for delivered files and date strings."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from claimloom.functions.dates import day_first, sheet_date
from claimloom.functions.logic import case_when
from claimloom.operators.columns import aggregate, extend, union_by_name
from claimloom.operators.joins import null_safe_join
from claimloom.sources.deliveries import Delivery
from claimloom.sources.storage import materialize


def audit_files(delivery: Delivery) -> DataFrame:
    """Return one row per file with its run date and its counts of header fields, data lines and bad lines."""
    line_counts = aggregate(
        delivery.data_lines(),
        ["file_name"],
        data_lines="count(*)",
        bad_lines="count(reason)",
    )
    return delivery.layouts.join(line_counts, "file_name", "left").selectExpr(
        "file_name",
        "folder",
        "header_fields",
        "coalesce(data_lines, 0) AS data_lines",
        "coalesce(bad_lines, 0) AS bad_lines",
        "run_date",
    )


def detect_header_drift(delivery: Delivery) -> DataFrame:
    """Find each file's missing, extra or duplicate columns, relative to the majority of files in its folder."""
    headers = materialize(delivery.headers().filter("names IS NOT NULL"))
    column_key = ["folder", "column_name"]
    file_columns = headers.selectExpr(
        "file_name", "folder", "explode(names) AS column_name"
    )
    actual = aggregate(file_columns, ["file_name", *column_key], times="count(*)")
    file_counts = aggregate(headers, ["folder"], files="count(*)")
    column_counts = aggregate(actual, column_key, files_with="count(*)").join(
        file_counts, "folder"
    )
    # An expected column is in over half of the files, so ``expected`` has fewer than twice the rows of ``actual``.
    is_expected = "files_with * 2 > files"
    expected = headers.selectExpr("file_name", "folder").join(
        column_counts.filter(is_expected).selectExpr(*column_key), "folder"
    )
    combined = aggregate(
        union_by_name([actual, expected]),
        ["file_name", *column_key],
        times="sum(times)",
    )
    problem_expr = case_when(
        [
            ("times IS NULL", "missing"),
            (f"NOT {is_expected}", "extra"),
            ("times > 1", "repeated"),
        ]
    )
    classified = null_safe_join(combined, column_counts, column_key).selectExpr(
        "file_name", "column_name", "folder", f"{problem_expr} AS problem", "files_with"
    )
    return classified.filter("problem IS NOT NULL")


def profile_date_values(tables: Iterable[DataFrame]) -> DataFrame:
    """Return each distinct string in the tables' date columns, with its frequency and parsed values."""

    def extract_date_strings(table: DataFrame) -> DataFrame:
        date_columns = ", ".join(
            name for name in table.columns if name.endswith("_date")
        )
        return table.selectExpr(f"explode(array({date_columns})) AS date_text")

    value_counts = aggregate(
        union_by_name(map(extract_date_strings, tables)).dropna(),
        ["date_text"],
        uses="count(*)",
    )
    return extend(
        value_counts,
        day_first=day_first("date_text"),
        sheet_date=sheet_date("date_text"),
    )
