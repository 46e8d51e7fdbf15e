"""Deduplication and top-N selection by key. Null is treated like any other key value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimloom.operators.columns import aggregate


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key by the SQL ordering ``order_by``, numbered in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle, so a skewed key
    sends at most ``n`` rows per task to the window.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_col}"
    return df.selectExpr("*", row_number_sql).filter(f"{rank_col} <= {n}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the entire first row per key by the SQL ordering ``order_by``, which must have no ties."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, /, **measures: str
) -> DataFrame:
    """Return each key's row with the highest unique ``order_col``, plus ``measures`` aggregated over all its rows."""
    latest_values = {
        name: f"max_by({name}, {order_col})" for name in df.columns if name not in keys
    }
    return aggregate(df, keys, **{**latest_values, **measures})


def drop_repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only rows whose key occurs exactly once. All rows of a duplicated key are dropped."""
    first_values = {name: f"first({name})" for name in df.columns if name not in keys}
    return (
        aggregate(df, keys, _rows="count(*)", **first_values)
        .filter("_rows = 1")
        .drop("_rows")
    )
