"""Helpers for building test tables and comparing results with DuckDB output or expected rows."""

import csv
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.sources.reports import REPORTS
from claimloom.sources.schemas import EXTRACT_SCHEMAS


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow extract table from dicts. Missing columns are null; ``row_no`` defaults to the 1-based index."""
    numbered_rows = [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(
        numbered_rows, to_arrow_schema(EXTRACT_SCHEMAS[table_name])
    )


def make_extract_df(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Build an extract DataFrame from dicts using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string ('name type, ...')."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def write_extracts(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every extract table to ``output_dir`` as Parquet. Tables not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in EXTRACT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def write_report(output_dir: Path, extracts_dir: str, report_name: str) -> str:
    """Write a report's extract rows as a CSV file in the source system's format."""
    report = REPORTS[report_name]
    path = output_dir / f"{report_name}.csv"
    extract_rows = pq.read_table(f"{extracts_dir}/{report.table}.parquet").to_pylist()
    extract_rows.sort(key=lambda row: row.get("row_no", 0))
    rows = [
        [row[column] for column in report.columns]
        for row in extract_rows
        if report.tag.items() <= row.items()
    ]
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerows([["Title"]] * report.preamble)
        writer.writerow(column.replace("_", " ").title() for column in report.columns)
        writer.writerows(rows)
        writer.writerows(
            [[], ["a"], ["b"], ["c"], ["Run on 20/12/2019 9:00"], ["end"]]
            if report.footer
            else []
        )
    return str(path)


def run_sql(extracts_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the extracts in ``extracts_dir``."""
    with duckdb.connect() as connection:
        for table_name in EXTRACT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{extracts_dir}/{table_name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def count_row_occurrences(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, rounding floats to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(
        tuple(
            float(f"{cell:.12g}") if isinstance(cell, float) else cell for cell in row
        )
        for row in rows
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = count_row_occurrences(actual)
    expected_counts = count_row_occurrences(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        extra = sorted(extra, key=repr)
        missing = sorted(missing, key=repr)
        raise AssertionError(
            f"{len(extra)} extra rows, {extra[:3]}; {len(missing)} missing rows, {missing[:3]}"
        )


def assert_matches_sql(df: DataFrame, extracts_dir: str, query: str) -> int:
    """Assert that ``df`` matches the query's column names, types and rows, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(extracts_dir, query)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], [
        pair for pair in zip(*schemas) if pair[0] != pair[1]
    ]
    assert_rows_equal(actual, expected)
    return actual.num_rows


def read_csv_rows(csv_dir: Path | str) -> list[dict[str, str]]:
    """Read the rows of all CSV part files under ``csv_dir`` in path order, without Spark."""
    rows = []
    for path in sorted(Path(csv_dir).rglob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def get_shuffled_columns(df):
    """Return the columns read by each scan upstream of a shuffle in the physical plan."""
    scan_columns = []
    stack = [(df._jdf.queryExecution().executedPlan().executedPlan(), False)]
    while stack:
        node, feeds_shuffle = stack.pop()
        if feeds_shuffle and node.nodeName().startswith("Scan"):
            scan_columns.append(set(node.schema().fieldNames()))
        children = (
            node.children().apply(index) for index in range(node.children().size())
        )
        stack += (
            (child, feeds_shuffle or node.nodeName() == "Exchange")
            for child in children
        )
    return scan_columns


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
