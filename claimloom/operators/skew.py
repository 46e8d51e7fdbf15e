"""Detect skewed keys, which have too many rows for a single task."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from itertools import accumulate
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.columns import aggregate, extend, union_by_name
from claimloom.sources.statistics import KeyStatistics

# Session config: a key with more rows than this is split across multiple tasks.
SKEW_THRESHOLD_CONF = "spark.claimloom.crowdedRows"
DEFAULT_SKEW_THRESHOLD = 100_000

# Only the most skewed keys are split, which bounds the data collected and broadcast. Any other key
# has less than 1/10,000 of the rows and takes the regular path, which gives the same results.
MOST_CROWDED_KEYS = 10_000
MOST_SLICES = 10_000

log = logging.getLogger(__name__)

_key_count_cache: ContextVar[dict] = ContextVar("key counts of the running job")


@contextmanager
def counting_once() -> Iterator[None]:
    """Cache key counts within this context and its threads, so that a table's keys are counted only once."""
    token = _key_count_cache.set(_key_count_cache.get({}))
    try:
        yield
    finally:
        _key_count_cache.reset(token)


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered skewed in this session."""
    return int(spark.conf.get(SKEW_THRESHOLD_CONF, str(DEFAULT_SKEW_THRESHOLD)))


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], key_stats: KeyStatistics | None = None
) -> DataFrame | None:
    """Return the skewed values of ``keys``, each with its number of salt buckets in ``_slices``.

    Returns None if there are none, so the only overhead for unskewed data is one pre-aggregated count. That count
    is skipped if ``key_stats``, the statistics of a stored table containing ``rows``, rule out skew.
    """
    if key_stats and key_stats.at_most(get_skew_threshold(rows.sparkSession), keys):
        return None
    return find_skewed_join_keys([rows], keys)[0]


def find_skewed_join_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str]
) -> list[DataFrame | None]:
    """Return the skewed keys for each of ``dfs`` in a chain of joins, using a single aggregation.

    A key's row count multiplies with each join, so skew is measured on the cumulative product of its counts.
    """
    spark = dfs[0].sparkSession
    threshold = get_skew_threshold(spark)
    side_cols = [f"_side_{index}" for index in range(len(dfs))]
    tagged = union_by_name(
        df.selectExpr(*keys, f"{index} AS _side") for index, df in enumerate(dfs)
    )
    counts = {
        name: f"greatest(count_if(_side = {index}), 1)"
        for index, name in enumerate(side_cols)
    }
    products = list(
        accumulate((f"double({name})" for name in side_cols), "{} * {}".format)
    )
    bucket_counts = {
        name: f"int(least(ceil({product} / {threshold}), {name}, {MOST_SLICES}))"
        for name, product in zip(side_cols, products)
    }
    skewed_keys = (
        aggregate(tagged, keys, **counts)
        .filter(f"{products[-1]} > {threshold}")
        .orderBy(F.expr(products[-1]).desc())
    )
    top_keys = _collect_key_counts(
        extend(skewed_keys.limit(MOST_CROWDED_KEYS), **bucket_counts), keys
    )
    if top_keys.num_rows == MOST_CROWDED_KEYS:
        log.warning(
            "Only the %d heaviest values of %s are spread over several tasks",
            MOST_CROWDED_KEYS,
            list(keys),
        )
    if any(pc.max(top_keys[name]).as_py() == MOST_SLICES for name in side_cols):
        log.warning(
            "A value of %s is spread over no more than %d tasks",
            list(keys),
            MOST_SLICES,
        )
    keys_per_side = (
        top_keys.filter(pc.field(name) > 1).select([*keys, name]) for name in side_cols
    )
    return [
        (
            F.broadcast(spark.createDataFrame(table).toDF(*keys, "_slices"))
            if table.num_rows
            else None
        )
        for table in keys_per_side
    ]


def _collect_key_counts(key_counts: DataFrame, keys: Sequence[str]) -> pa.Table:
    @cache
    def collect_counts() -> pa.Table:
        log.debug("Counting %s", ", ".join(keys))
        return key_counts.toArrow()

    lock, cached_collect = _key_count_cache.get({}).setdefault(
        (key_counts.semanticHash(), *keys), (Lock(), collect_counts)
    )
    with lock:
        return cached_collect()
