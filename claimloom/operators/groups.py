"""Per-row group aggregates and rollup subtotals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.columns import aggregate, union_by_name
from claimloom.operators.joins import null_safe_join
from claimloom.operators.skew import find_skewed_keys
from claimloom.sources.storage import materialize

# Maps each grouping's additional key columns to its named aggregate expressions.
Groupings = Mapping[tuple[str, ...], Mapping[str, str]]


def with_group_aggregates(
    df: DataFrame,
    parent_keys: Sequence[str],
    groupings: Groupings,
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Add group aggregates to each row, with every grouping nested within ``parent_keys``.

    Rows with non-skewed keys are shuffled once, and each grouping is a window over that partitioning. A window
    would send a skewed key to a single task, so those rows are aggregated and joined back instead. That reads
    ``df`` once per grouping, so it is materialized first. If ``df`` only adds columns to a DataFrame that is
    cheaper to compute, pass that as ``source_df`` to use it for skew detection.
    """
    skewed_keys = find_skewed_keys(df if source_df is None else source_df, parent_keys)
    if skewed_keys is None:
        return _aggregate_by_window(df, parent_keys, groupings)
    df = materialize(df)
    non_skewed_df = _aggregate_by_window(
        null_safe_join(df, skewed_keys, parent_keys, "left_anti"),
        parent_keys,
        groupings,
    )
    return non_skewed_df.unionByName(
        _aggregate_by_join(
            null_safe_join(df, skewed_keys, parent_keys, "left_semi"),
            parent_keys,
            groupings,
        )
    )


def _aggregate_by_window(
    df: DataFrame, parent_keys: Sequence[str], groupings: Groupings
) -> DataFrame:
    """Add window aggregates, computing prefixes of the longest grouping first so that they share one sort."""
    longest_keys = max(groupings, key=len)
    window_exprs = [
        f"{sql} OVER (PARTITION BY {', '.join([*parent_keys, *keys])}) AS {name}"
        for keys in sorted(
            groupings, key=lambda keys: (keys != longest_keys[: len(keys)], len(keys))
        )
        for name, sql in groupings[keys].items()
    ]
    return (
        df.repartition(*parent_keys)
        .sortWithinPartitions(*parent_keys, *longest_keys)
        .selectExpr("*", *window_exprs)
    )


def _aggregate_by_join(
    df: DataFrame, parent_keys: Sequence[str], groupings: Groupings
) -> DataFrame:
    joined_df = df
    for keys, measures in groupings.items():
        group_keys = [*parent_keys, *keys]
        joined_df = null_safe_join(
            joined_df, aggregate(df, group_keys, **measures), group_keys
        )
    return joined_df


def rollup_subtotals(
    cells: DataFrame, dimensions: Sequence[str], /, **measures: str
) -> DataFrame:
    """Roll up pre-aggregated ``cells``; ``level`` is the number of leading ``dimensions`` a row is grouped by.

    Unlike ``DataFrame.rollup``, this returns the grand total (level 0) even when the input is empty.
    """
    grouping_sets = [dimensions[:count] for count in range(1, len(dimensions) + 1)]
    level = F.expr(f"{len(dimensions)} - bit_count(grouping_id()) AS level")
    agg_exprs = [F.expr(f"{sql} AS {name}") for name, sql in measures.items()]
    level_dfs = [
        cells.groupingSets(grouping_sets, *dimensions).agg(level, *agg_exprs),
        cells.agg(F.expr("0 AS level"), *agg_exprs),
    ]
    return union_by_name(level_dfs).selectExpr("level", *dimensions, *measures)
