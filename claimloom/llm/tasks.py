"""Helpers for running vectorised Python functions over a text column in size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.llm.arrays import value_change_mask, sizes_to_offsets
from claimloom.sources.storage import (
    materialize_result,
    write_shared_file,
    get_shuffle_partitions,
)

# Texts are processed in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 512 * 1024

# Count arrays are summed in blocks of this many cells, with a partial aggregation per group of this many tasks.
_CELLS_PER_BLOCK = 8192
_TASKS_PER_SUBTOTAL = 256

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each batch sent to Python is copied several times off-heap, and Spark's default size limit is far higher.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * SLICE_BYTES

# Output column values, in schema order.
Columns = Sequence[np.ndarray | pa.Array | list]
PartitionFunc = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]


def sanitize_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and clean up its shuffle files, which may be as large as the corpus."""
    return build_and_store(df.sparkSession, lambda: df)


def store_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key`` so joins on it don't reshuffle ``df``. The key must not be skewed."""
    return build_and_store(
        df.sparkSession,
        lambda: df.repartition(get_shuffle_partitions(df.sparkSession), key),
        key,
    )


def build_and_store(
    spark: SparkSession, build: Callable[[], DataFrame], bucket_by: str | None = None
) -> DataFrame:
    """Materialize the result of ``build`` and clean up its shuffle files and intermediate scratch tables."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_result(spark, build, bucket_by)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def with_computed_columns(
    df: DataFrame, func: Callable[..., Columns], schema_ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema_ddl`` ('name type, ...') by applying ``func`` to slices of ``inputs``.

    The first input must be a text column. Only the inputs are sent to Python, and there is no shuffle.
    """
    schema = _prepare_and_parse_schema(df.sparkSession, schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        parts = (
            func(*(array[start:end] for array in arrays))
            for start, end in _slice_bounds(arrays[0])
        )
        return pa.concat_arrays(
            [_to_record_batch(part, arrow_schema).to_struct_array() for part in parts]
        )

    # Catalyst would inline a deterministic UDF into every filter on its result and re-evaluate it.
    udf = F.arrow_udf(process_batch, schema).asNondeterministic()
    struct_col = f"computed_{uuid4().hex}"
    computed_df = df.withColumn(struct_col, udf(*inputs))
    return computed_df.withColumns(
        {name: F.col(struct_col)[name] for name in schema.names}
    ).drop(struct_col)


def map_batches(df: DataFrame, func: PartitionFunc, schema_ddl: str) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It must yield columns matching ``schema_ddl``."""
    schema = _prepare_and_parse_schema(df.sparkSession, schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(part, arrow_schema) for part in func(batches)
        ),
        schema,
    )


def map_slices(df: DataFrame, func: PartitionFunc, schema_ddl: str) -> DataFrame:
    """Like ``map_batches``, but slice each batch by the byte size of its ``text`` column."""

    def process_partition(batches):
        return func(
            batch[start:end]
            for batch in batches
            for start, end in _slice_bounds(batch["text"])
        )

    return map_batches(df, process_partition, schema_ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group to produce the columns in ``schema_ddl``. The caller must bound group sizes."""
    schema = _prepare_and_parse_schema(df.sparkSession, schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(_to_record_batch(func(group), arrow_schema))

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def aggregate_corpus_counts(
    docs: DataFrame, update_counts: Callable[[np.ndarray, pa.Array], None], n_cells: int
) -> np.ndarray:
    """Return an array of ``n_cells`` counts, accumulated over all texts by ``update_counts``.

    Each task fills a local array. The arrays are summed block by block in two shuffles, so the driver
    collects a single array regardless of the number of tasks.
    """

    def count_partition(batches):
        counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            update_counts(counts, batch["text"])
        for start in range(0, n_cells, _CELLS_PER_BLOCK):
            if (block := counts[start : start + _CELLS_PER_BLOCK]).any():
                yield [start], [block.tobytes()]

    def sum_blocks(blocks):
        total = sum(
            np.frombuffer(block.as_buffer(), np.int64) for block in blocks["counts"]
        )
        return [blocks["first"][0].as_py()], [total.tobytes()]

    schema_ddl = "first int, counts binary"
    partial_df = map_slices(docs.select(sanitize_text()), count_partition, schema_ddl)
    partial_df = partial_df.selectExpr(
        "*", f"spark_partition_id() div {_TASKS_PER_SUBTOTAL} AS tasks"
    )
    subtotals_df = map_groups(partial_df, ["first", "tasks"], sum_blocks, schema_ddl)
    total = np.zeros(n_cells, np.int64)
    for start, counts in map_groups(
        subtotals_df, ["first"], sum_blocks, schema_ddl
    ).collect():
        total[start : start + _CELLS_PER_BLOCK] = np.frombuffer(counts, np.int64)
    return total


def _slice_bounds(texts: pa.Array) -> Iterable[tuple[int, int]]:
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    return pairwise(
        [*np.flatnonzero(value_change_mask(starts // SLICE_BYTES)).tolist(), len(texts)]
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers and cap the Arrow batch size, unless already configured."""
    _distribute_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def _prepare_and_parse_schema(spark: SparkSession, schema_ddl: str) -> StructType:
    prepare_workers(spark)
    return StructType.fromDDL(schema_ddl)


@cache
def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip so they can import it without installing it."""
    package = Path(__file__).parents[1]
    # A package loaded from an archive was submitted with --py-files, so the executors already have it.
    if not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(write_shared_file(spark, ".zip", buffer.getvalue()))
