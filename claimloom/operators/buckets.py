"""Scratch tables that keep their partitioning, so that looking their rows up needs no shuffle of them.

A table is bucketed by one struct of its key columns. Two structs are equal where their fields are equal or both
null, so a plain join on it matches null with null; ``<=>`` would not count as a join on the bucket column. A struct
also hashes like its fields, so rows that have just been grouped by the keys are already in their buckets' tasks.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from claimloom.operators.joins import null_safe_join
from claimloom.sources.storage import (
    materialize_result,
    get_shuffle_partitions,
    get_or_materialize,
)

_BUCKET_KEY = "_bucket_key"


class KeyedTable:
    """A table that holds each value of its ``keys`` at most once, and so has no hot one."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.rows = rows.drop(_BUCKET_KEY)
        self._keyed = (
            rows if _BUCKET_KEY in rows.columns else _with_bucket_key(rows, keys)
        )

    def stored(self) -> "KeyedTable":
        """The table in sorted buckets, one per shuffle partition. Its last shuffle should have been by its keys."""
        store = partial(
            materialize_result, self.rows.sparkSession, lambda: self._keyed, _BUCKET_KEY
        )
        return KeyedTable(get_or_materialize(self._keyed, store), self.keys)

    def without(self, others: "DataFrame | KeyedTable") -> "KeyedTable":
        """The rows whose keys are not among those of ``others``, which may have hot ones."""
        if isinstance(others, DataFrame):
            others = KeyedTable(
                _with_bucket_key(others, self.keys).select(_BUCKET_KEY).distinct(),
                self.keys,
            )
        return KeyedTable(
            self._keyed.join(others._keyed, _BUCKET_KEY, "left_anti"), self.keys
        )

    def keys_only(self) -> "KeyedTable":
        """The table without its other columns."""
        return KeyedTable(self._keyed.select(_BUCKET_KEY, *self.keys), self.keys)

    def renamed(self, name: Callable[[str], str]) -> "KeyedTable":
        """The table with a new ``name`` for each column but the keys."""
        names = {
            column: name(column)
            for column in self.rows.columns
            if column not in self.keys
        }
        return KeyedTable(self._keyed.withColumnsRenamed(names), self.keys)


def join_bucketed_lookups(
    rows: DataFrame,
    crowded: DataFrame | None,
    more: Sequence[KeyedTable],
    tables: Sequence[KeyedTable],
) -> DataFrame:
    """``rows`` and those of ``more``, each beside what ``tables`` hold for its keys, null matching null.

    Only ``rows`` are shuffled, once. Adaptive execution cannot split a bucket, so those with ``crowded`` keys stay
    out of it, and are joined with just the few rows that the tables have for these.
    """
    keys = tables[0].keys
    calm = _with_bucket_key(
        rows if crowded is None else null_safe_join(rows, crowded, keys, "left_anti"),
        keys,
    )
    joined = calm.repartition(get_shuffle_partitions(rows.sparkSession), _BUCKET_KEY)
    for table in more:
        joined = joined.unionByName(table._keyed, allowMissingColumns=True)
    for table in tables:
        joined = joined.join(table._keyed.drop(*keys), _BUCKET_KEY, "left")
    if crowded is None:
        return joined.drop(_BUCKET_KEY)
    spread = null_safe_join(rows, crowded, keys, "left_semi")
    for table in tables:
        spread = null_safe_join(
            spread, null_safe_join(table.rows, crowded, keys, "left_semi"), keys
        )
    return joined.drop(_BUCKET_KEY).unionByName(spread, allowMissingColumns=True)


def _with_bucket_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr(f"struct({', '.join(keys)}) AS {_BUCKET_KEY}", "*")
