"""Readers and writers for typed Parquet tables and their CSV exports."""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from claimloom.operators.columns import (
    aggregate,
    extend,
    nullify_missing_strings,
    project,
    quote_identifier,
)
from claimloom.session import run_concurrently
from claimloom.sources.records import read_records, split_fields, unescape_field
from claimloom.sources.schemas import (
    COMBINED_CLAIMS,
    CLAIM_REGISTER,
    TEXT,
    make_schema,
    get_column_types,
)
from claimloom.sources.staging import place_for, replacing, require_safe_to_overwrite
from claimloom.sources.statistics import (
    KeyStatistics,
    write_statistics,
    read_statistics,
    materialize_with_statistics,
    observe_statistics,
)
from claimloom.sources.storage import exists, has_large_file, materialize, scratch_scope

# RFC 4180 with a header. Whitespace is preserved, and nulls are written as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # The default is the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Keeps each file small enough to open in a spreadsheet and to be read back directly by a single task.
CSV_ROWS_PER_FILE = 250_000

# File systems limit name length, so longer partition values are replaced by their hash.
_MAX_PARTITION_VALUE_LENGTH = 120


class InputError(ValueError):
    """Raised when an input is missing or does not match the expected schema."""


def require_location(spark: SparkSession, location: str) -> None:
    """Raise an ``InputError`` if ``location`` does not exist."""
    if not exists(spark, location):
        raise InputError(f"{location}: there is no such file or folder")


def require_columns(
    source_name: str,
    actual: StructType,
    expected: StructType,
    optional: Collection[str] = (),
) -> None:
    """Raise an ``InputError`` listing every missing required column and type mismatch in ``actual``."""
    actual_types = get_column_types(actual)
    errors = []
    for name, data_type in get_column_types(expected).items():
        if name in actual_types and actual_types[name] != data_type:
            errors.append(
                f"column {name} is {actual_types[name].simpleString()}, not {data_type.simpleString()}"
            )
        elif name not in actual_types and name not in optional:
            errors.append(f"column {name} is missing")
    if errors:
        raise InputError(f"{source_name}: {'; '.join(errors)}")


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read Parquet with an explicit schema, validating it first because Spark reads missing columns as null."""
    require_location(spark, location)
    require_columns(location, spark.read.parquet(location).schema, schema, optional)
    return spark.read.schema(schema).parquet(location)


def write_table(
    rows: DataFrame,
    location: str,
    folder_per: str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` as Parquet and return the stored table. Existing output is kept until the write completes.

    If ``folder_per`` is set, the output is partitioned by that column. If ``keys`` are given, their statistics are
    collected during the write and saved with the table.
    """
    # Rebalance so that not every task writes to every partition, while still splitting skewed values.
    output_df = rows.hint("rebalance", folder_per) if folder_per else rows
    output_df, get_statistics = (
        observe_statistics(output_df, keys) if keys else (output_df, None)
    )
    with place_for(rows.sparkSession, location) as write_path:
        output_df.write.parquet(write_path, mode="append", partitionBy=folder_per)
        if get_statistics:
            write_statistics(rows.sparkSession, write_path, get_statistics())
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def write_csv(rows: DataFrame, location: str) -> None:
    """Write ``rows`` as CSV, without scientific notation and with nulls as empty fields.

    Existing output is kept until the write completes.
    """
    with place_for(rows.sparkSession, location) as write_path:
        _csv_writer(rows).csv(write_path, mode="append")


def write_exceptions(rows: DataFrame, location: str, /, **partition_exprs: str) -> None:
    """Write ``rows`` as CSV, partitioned by the SQL expressions in ``partition_exprs``.

    Only non-empty partitions produce files. Files from previous runs are removed, even superseded ones, so
    nobody acts on stale exceptions. They are kept until the new rows have been computed.
    """
    spark = rows.sparkSession
    require_safe_to_overwrite(spark, location, partition_exprs)
    with scratch_scope():
        output_df = materialize(rows) if exists(spark, location) else rows
        writer = _csv_writer(
            extend(
                output_df,
                **{
                    name: encode_partition_value(expr)
                    for name, expr in partition_exprs.items()
                },
            )
        )
        writer.option("partitionOverwriteMode", "static").partitionBy(
            *partition_exprs
        ).csv(location, mode="overwrite")


def _csv_writer(rows: DataFrame) -> DataFrameWriter:
    double_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, DoubleType)
    ]
    formatted_df = project(
        rows,
        rows.columns,
        **{
            name: f"format_number({quote_identifier(name)}, '0.{'#' * 30}')"
            for name in double_columns
        },
    )
    return formatted_df.write.options(
        **CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE
    )


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema``, matched by name, from CSV written by ``write_csv`` or a spreadsheet.

    Empty strings and 'NA' are read as null. A value that does not match its declared type fails the read.
    Large files are read in parallel, even if their quoted fields contain line breaks.
    """
    rows = _read_whole_csv(spark, location, lambda header: schema)
    require_columns(location, rows.schema, schema)
    return rows.selectExpr(*schema.names)


def read_claims(spark: SparkSession, location: str) -> DataFrame:
    """Read all columns of a combined claims table or claim register from Parquet or CSV.

    A CSV file is treated as a register if it has ``row_no``. Undeclared columns are read as strings.
    """
    if is_csv(location):
        return _read_whole_csv(
            spark,
            location,
            lambda header: CLAIM_REGISTER if "row_no" in header else COMBINED_CLAIMS,
        )
    require_location(spark, location)
    return spark.read.parquet(location)


def _read_whole_csv(
    spark: SparkSession,
    location: str,
    resolve_schema: Callable[[list[str]], StructType],
) -> DataFrame:
    require_location(spark, location)
    options = {
        **CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    header = spark.read.options(**options).csv(location).columns
    # Spreadsheets save with CRLF. Spark's line ending auto-detection would also alter line breaks inside values.
    if header and header[-1].endswith("\r"):
        options["lineSep"] = "\r\n"
        header = spark.read.options(**options).csv(location).columns
    declared_types = get_column_types(resolve_schema(header))
    file_schema = make_schema(
        **{name: declared_types.get(name, TEXT) for name in header}
    )
    if has_large_file(spark, location):
        return nullify_missing_strings(_read_in_splits(spark, location, file_schema))
    return nullify_missing_strings(
        spark.read.schema(file_schema).options(**options).csv(location)
    )


def _read_in_splits(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Parse complete records in parallel with ``from_csv``, since Spark reads each multiline file in one task."""
    records_df = read_records(spark, location, location.rstrip("/")).filter(
        "line != ''"
    )
    headers_df = materialize(
        aggregate(
            records_df,
            ["file_name"],
            header_no="min(line_no)",
            line="min_by(line, line_no)",
        )
    )
    column_names = F.expr(
        f"transform({split_fields('line')}, name -> lower({unescape_field('name')}))"
    )
    distinct_headers = (
        headers_df.groupBy(column_names)
        .agg(F.min("file_name").alias("file_name"))
        .orderBy("file_name")
        .take(2)
    )
    if len(distinct_headers) > 1:
        raise InputError(
            f"{distinct_headers[1].file_name}: the header is not that of {distinct_headers[0].file_name}"
        )
    data_df = records_df.join(headers_df.drop("line"), "file_name").filter(
        "line_no > header_no"
    )
    # Outside quotes, from_csv treats U+FEFF as a byte order mark and U+FFFF as the end of the record.
    all_quoted = f"""concat('"', array_join({split_fields("line")}, '","'), '"')"""
    record = F.expr(
        f"if(startswith(line, '\ufeff') OR contains(line, '\uffff'), coalesce({all_quoted}, line), line)"
    )
    return data_df.select(
        F.inline(
            F.array(
                F.from_csv(record, schema.toDDL(), {**CSV_OPTIONS, "mode": "FAILFAST"})
            )
        )
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


def publish(
    rows: DataFrame,
    output_dir: str,
    name: str,
    keys: Sequence[str] = (),
    **reports: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write ``name.parquet``, export ``name.csv`` and one CSV per report from it, and return the stored table.

    Outputs are staged and replace their previous versions in ``output_dir`` together, once all are complete.
    See ``write_table`` for ``keys``.
    """
    spark = rows.sparkSession
    transforms = {name: lambda df: df, **reports}
    with replacing(
        spark,
        output_dir,
        f"{name}.parquet",
        *(f"{export_name}.csv" for export_name in transforms),
    ) as staging_dir:
        stored_df = write_table(rows, f"{staging_dir}/{name}.parquet", keys=keys)

        def export_csv(export_name: str) -> None:
            with scratch_scope():
                write_csv(
                    transforms[export_name](stored_df),
                    f"{staging_dir}/{export_name}.csv",
                )

        run_concurrently(
            spark, *(partial(export_csv, export_name) for export_name in transforms)
        )
    return spark.read.schema(rows.schema).parquet(f"{output_dir}/{name}.parquet")


def is_csv(location: str) -> bool:
    """Return whether ``location`` has a ``.csv`` extension."""
    return location.rstrip("/").endswith(".csv")


def read_published(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a published table from CSV or Parquet."""
    return (read_csv if is_csv(location) else read_table)(spark, location, schema)


def read_with_statistics(
    spark: SparkSession, location: str, schema: StructType, keys: Sequence[str]
) -> tuple[DataFrame, KeyStatistics]:
    """Read a table with ``read_published`` and return it with its saved key statistics.

    If none were saved, CSV statistics are collected while materializing a scratch table, and Parquet falls back
    to the row count from its footers.
    """
    rows = read_published(spark, location, schema)
    if is_csv(location):
        return materialize_with_statistics(rows, keys)
    return rows, read_statistics(spark, location) or KeyStatistics(
        row_count := rows.count(), keys, row_count
    )


def encode_partition_value(expr: str) -> str:
    """Return SQL that encodes each value of ``expr``, even null or empty, as a unique, short ASCII directory name."""
    encoded = f"url_encode({expr})"
    return f"""CASE
        WHEN {expr} IS NULL THEN '(none)'
        WHEN {expr} = '' THEN '(empty)'
        WHEN length({encoded}) > {_MAX_PARTITION_VALUE_LENGTH} THEN concat('(', sha2({expr}, 256), ')')
        ELSE {encoded} END"""
