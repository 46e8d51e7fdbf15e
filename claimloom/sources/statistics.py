"""Key statistics collected while a table is written, so that later steps need no separate counting pass."""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimloom.sources.storage import (
    get_total_bytes,
    exists,
    materialize,
    read_file,
    write_file,
)

_FILE = "_statistics.json"

# Number of count-min sketch counters that keys are hashed to. Each task reports them with its other metrics.
_SKETCH_WIDTH = 256


class KeyStatistics(NamedTuple):
    """A table's exact row count and an upper bound on the number of rows per value of ``keys``."""

    rows: int
    keys: Sequence[str]
    most_per_key: int

    def at_most(self, limit: int, keys: Sequence[str]) -> bool:
        """Return whether every value of ``keys`` is guaranteed to have at most ``limit`` rows."""
        return (
            self.most_per_key if set(self.keys) <= set(keys) else self.rows
        ) <= limit


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return ``df`` with an observation attached, and a function that returns its row count after the write.

    There must be no shuffle between the observation and the write, because rerun map tasks are double-counted.
    """
    observation = Observation()
    return (
        df.observe(observation, F.expr("count(*) AS rows")),
        lambda: observation.get["rows"],
    )


def observe_statistics(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Callable[[], KeyStatistics]]:
    """Like ``observe_row_count``, for all statistics. The largest count-min sketch counter bounds the rows per key."""
    observation = Observation()
    sketch_expr = f"count_min_sketch(xxhash64({', '.join(keys)}), {2 / _SKETCH_WIDTH}D, 0.25D, 0) AS sketch"

    def get_statistics() -> KeyStatistics:
        counters = np.frombuffer(observation.get["sketch"][-8 * _SKETCH_WIDTH :], ">i8")
        return KeyStatistics(int(counters.sum()), list(keys), int(counters.max()))

    return df.observe(observation, F.expr(sketch_expr)), get_statistics


def materialize_with_statistics(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, KeyStatistics]:
    """Materialize ``df`` as a scratch table and return it with its key statistics."""
    observed_df, get_statistics = observe_statistics(df, keys)
    return materialize(observed_df), get_statistics()


def write_statistics(
    spark: SparkSession, location: str, statistics: KeyStatistics
) -> None:
    """Write ``statistics`` to a sidecar file for the table that was just written to ``location``."""
    payload = {**statistics._asdict(), "bytes": get_total_bytes(spark, location)}
    write_file(spark, f"{location}/{_FILE}", json.dumps(payload).encode())


def read_statistics(spark: SparkSession, location: str) -> KeyStatistics | None:
    """Return the statistics of the table at ``location``, or None if they are missing or its size has changed."""
    if not exists(spark, f"{location}/{_FILE}"):
        return None
    content = read_file(spark, f"{location}/{_FILE}")
    payload = json.loads(content)
    return (
        KeyStatistics(**payload)
        if payload.pop("bytes") + len(content) == get_total_bytes(spark, location)
        else None
    )
