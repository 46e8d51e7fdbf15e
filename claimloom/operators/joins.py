"""Null-safe equi-joins, in which null join keys match each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.columns import aggregate, extend, project, repeat_rows
from claimloom.operators.skew import (
    find_skewed_join_keys,
    find_skewed_keys,
    get_skew_threshold,
)
from claimloom.sources.statistics import KeyStatistics
from claimloom.sources.storage import materialize, input_size_at_most

BROADCAST_BYTES = 8 * 1024 * 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a filtered table if its input files are small; otherwise let Spark decide."""
    return F.broadcast(df) if input_size_at_most(df, BROADCAST_BYTES) else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of each key column.

    A null-safe join gives each side its own shuffle, which adaptive query execution (AQE) needs
    to split a skewed key. AQE can split either side of an inner join and the left side of a
    left, semi or anti join. For skew on the right side of a left join, use ``skew_join``. Use a full
    join only when the keys are unique on both sides.
    """
    right_aliases = {key: f"_their_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    if how == "full":
        joined = extend(
            joined,
            **{
                key: f"coalesce({key}, {alias})" for key, alias in right_aliases.items()
            },
        )
    return joined.drop(*right_aliases.values())


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` occur in ``right``."""
    return null_safe_join(left, right.selectExpr(*keys).distinct(), keys, "left_semi")


def semi_join_batch(df: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join a large table to a stored ``batch``, broadcasting a small batch to avoid shuffling the table."""
    batch_keys = batch.selectExpr(*keys).distinct()
    return null_safe_join(df, broadcast_if_small(batch_keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` do not occur in ``right``."""
    return null_safe_join(left, right.selectExpr(*keys).distinct(), keys, "left_anti")


def with_match_flag(
    left: DataFrame, right: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row's ``keys`` occur in ``right``."""
    right_keys = (
        right.selectExpr(*keys).distinct().selectExpr(*keys, f"true AS {flag_col}")
    )
    return extend(
        null_safe_join(left, right_keys, keys), **{flag_col: f"{flag_col} IS NOT NULL"}
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_stats: KeyStatistics | None = None,
) -> DataFrame:
    """Perform a null-safe left join that handles skewed keys on the right side.

    AQE cannot split that side, so the right rows of a skewed key are salted and its left rows are
    replicated for every salt value. Without skewed keys this is a plain ``null_safe_join``.
    ``key_stats`` optionally gives the statistics of a stored table that contains the right side.
    """
    return _salted_join(left, right, find_skewed_keys(right, keys, key_stats), keys)


def skew_join_all(
    left: DataFrame, right_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Skew-join each of ``right_dfs`` in turn on the same ``keys``, detecting skew once for all the joins."""
    for right, skewed_keys in zip(right_dfs, find_skewed_join_keys(right_dfs, keys)):
        left = _salted_join(left, right, skewed_keys, keys)
    return left


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    skewed_keys: DataFrame | None,
    keys: Sequence[str],
) -> DataFrame:
    if skewed_keys is None:
        return null_safe_join(left, right, keys)
    explode_salts_sql = "explode(sequence(0, coalesce(_slices, 1) - 1)) AS _slice"
    replicated_left = null_safe_join(left, skewed_keys, keys).selectExpr(
        "*", explode_salts_sql
    )
    joined = null_safe_join(
        replicated_left,
        _assign_salt(materialize(right), skewed_keys, keys),
        [*keys, "_slice"],
    )
    # A skewed key always matches in some salt bucket, so an empty bucket must not add an unmatched row.
    joined = joined.filter("_slices IS NULL OR _copies IS NOT NULL")
    return repeat_rows(joined, "coalesce(_copies, 1)").drop(
        "_slice", "_slices", "_copies"
    )


def _assign_salt(
    df: DataFrame, skewed_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a salt (``_slice``) and the number of input rows that each output row represents (``_copies``).

    The salt depends only on row content, so it is deterministic across task retries. Duplicate rows
    would then share a salt, so they are collapsed into counted batches that are salted separately.
    """
    batch_size = get_skew_threshold(df.sparkSession)
    unskewed_df = null_safe_join(df, skewed_keys, keys, "left_anti").selectExpr(
        "*", "0 AS _slice", "1L AS _copies"
    )
    row_counts = aggregate(
        null_safe_join(df, skewed_keys, keys, "inner"),
        [*df.columns, "_slices"],
        _rows="count(*)",
    )
    salted_batches = project(
        row_counts.selectExpr(
            "*", f"explode(sequence(0L, _rows - 1, {batch_size}L)) AS _dealt"
        ),
        unskewed_df.columns,
        _slice=f"int(pmod(xxhash64({', '.join(df.columns)}, _dealt), _slices))",
        _copies=f"least({batch_size}L, _rows - _dealt)",
    )
    return unskewed_df.unionByName(salted_batches)
