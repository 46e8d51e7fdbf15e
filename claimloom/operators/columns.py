"""Projection, reshaping and aggregation helpers built on named SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimloom.functions.logic import from_source
from claimloom.functions.text import missing_as_null


def extend(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace ``columns``. Expressions are evaluated against the input columns, not the new ones."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def with_column_no_pushdown(rows: DataFrame, name: str, sql: str) -> DataFrame:
    """Add or replace an expensive column, blocking predicate pushdown for later filters on it.

    Catalyst pushes a filter below a projection by inlining the expression, which evaluates it
    twice. It does not push the filter below a generator, so the value is passed through ``explode``.
    """
    return extend(extend(rows, **{name: sql}), **{name: f"explode(array({name}))"})


def project(rows: DataFrame, names: Iterable[str], /, **exprs: str) -> DataFrame:
    """Select ``names`` in order, computing those in ``exprs`` and passing the rest through unchanged."""
    return rows.selectExpr(
        *(
            (
                f"{exprs[n]} AS {quote_identifier(n)}"
                if n in exprs
                else quote_identifier(n)
            )
            for n in names
        )
    )


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys``, including null keys, and compute the aggregate expressions in ``measures``."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def prefix_columns(rows: DataFrame, source: str, keys: Sequence[str]) -> DataFrame:
    """Rename all columns except ``keys`` to ``source__column`` to avoid collisions when joining sources."""
    return rows.toDF(
        *(name if name in keys else from_source(source, name) for name in rows.columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_fields(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[str], value_column: str
) -> DataFrame:
    """Unpivot ``fields`` into rows of ``keys``, the ``field`` name and its string value in ``value_column``."""
    stack_args = ", ".join(f"'{field}', string({field})" for field in fields)
    return rows.selectExpr(
        *keys, f"stack({len(fields)}, {stack_args}) AS (field, {value_column})"
    )


def repeat_rows(rows: DataFrame, count_sql: str) -> DataFrame:
    """Repeat each row the number of times given by ``count_sql``, which must evaluate to a positive number."""
    return rows.selectExpr("*", f"explode(sequence(1, {count_sql})) AS _repeat").drop(
        "_repeat"
    )


def nullify_missing_strings(rows: DataFrame) -> DataFrame:
    """Replace empty strings and 'NA' with null in every string column."""
    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    return project(
        rows,
        rows.columns,
        **{name: missing_as_null(quote_identifier(name)) for name in string_columns},
    )
