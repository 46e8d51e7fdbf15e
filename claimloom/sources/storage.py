"""File utilities for any Hadoop file system, and scratch storage shared by the executors."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# Above this many files, looking up their sizes costs more than it can save.
_MAX_FILES_TO_STAT = 64

_scoped_scratch_folders: ContextVar[list] = ContextVar("scratch folders made in scope")
_job_cache: ContextVar[tuple[list, dict]] = ContextVar(
    "scratch folders and steps that a job's runs share"
)


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    file_system, path = _resolve(spark, location)
    file_system.createNewFile(path)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, location: str) -> bytes:
    """Return the contents of a small file."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    (file_system, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} could not be renamed to {target}")


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def has_large_file(spark: SparkSession, location: str) -> bool:
    """Return whether any file at ``location`` exceeds the session's maximum split size. No file is opened."""
    max_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(_SPLIT_SETTING)
    )
    return (
        not spark.read.format("binaryFile")
        .load(location)
        .filter(f"length > {max_bytes}")
        .isEmpty()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in ``folder``, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def input_size_at_most(rows: DataFrame, size: int) -> bool:
    """Return whether the input files of ``rows`` are known to total at most ``size`` bytes. Runs no Spark job."""
    files = rows.inputFiles()
    if not 0 < len(files) <= _MAX_FILES_TO_STAT:
        return False
    resolved_paths = (_resolve(rows.sparkSession, unquote(file)) for file in files)
    return (
        sum(
            file_system.getFileStatus(path).getLen()
            for file_system, path in resolved_paths
        )
        <= size
    )


def fingerprint_files(spark: SparkSession, locations: list[str]) -> str:
    """Return a fingerprint that changes when a data file under ``locations`` is added, removed or rewritten.

    It is computed on the executors from paths, sizes and modification times; no file is opened.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(locations)
    )
    digest_expr = "sum(CAST(xxhash64(path, length, modificationTime) AS decimal(38,0)))"
    return files_df.selectExpr(f"concat_ws('/', count(*), {digest_expr})").first()[0]


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory accessible to all executors. It is deleted when the application exits."""
    folder = f"{_shared_root(spark).rstrip('/')}/claimloom-{label}-{uuid4().hex}"
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scoped_scratch_folders.get([]).append((file_system, path))
    return folder


def write_shared_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write a new file accessible to all executors and return its URI. It is kept until the application exits."""
    location = f"{_shared_root(spark).rstrip('/')}/claimloom-{uuid4().hex}{suffix}"
    write_file(spark, location, content)
    file_system, path = _resolve(spark, location)
    file_system.deleteOnExit(path)
    return file_system.makeQualified(path).toUri().toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary directory in ``parent`` and delete it when the block exits."""
    folder = f"{parent}/_staging-{uuid4().hex}"
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created within the block as soon as it exits.

    Otherwise they would accumulate with every job stage and streaming micro-batch until the application exits.
    """
    scratch_folders = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for file_system, path in scratch_folders:
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)


@contextmanager
def sharing_steps() -> Iterator[None]:
    """Open a ``scratch_scope`` in which runs over the same inputs share their ``get_or_materialize`` results."""
    with scratch_scope():
        token = _job_cache.set((_scoped_scratch_folders.get(), {}))
        try:
            yield
        finally:
            _job_cache.reset(token)


def get_or_materialize(
    rows: DataFrame, materialize_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Return the scratch table for ``rows``, calling ``materialize_fn`` unless it is already cached.

    Within ``sharing_steps``, the table is cached until that block exits and reused for the same query plan over the
    same inputs. Settings that affect a step are part of its plan, so it is never shared across differing values.
    """
    if (job_cache := _job_cache.get(None)) is None:
        return materialize_fn()
    shared_folders, step_cache = job_cache

    @cache
    def materialize_shared() -> DataFrame:
        token = _scoped_scratch_folders.set(shared_folders)
        try:
            return materialize_fn()
        finally:
            _scoped_scratch_folders.reset(token)

    original_df, lock, get_table = step_cache.setdefault(
        (rows.semanticHash(), *rows.columns), (rows, Lock(), materialize_shared)
    )
    if not original_df.sameSemantics(rows):
        return materialize_fn()
    with lock:
        return get_table()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimloom-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table, so they are computed only once, and return that table.

    The table survives executor loss, allows column pruning in later steps, and gives Spark an accurate
    size for deciding whether to broadcast it.
    """
    return materialize_result(rows.sparkSession, lambda: rows)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], bucket_by: str | None = None
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch tables it created.

    With ``bucket_by``, the table is bucketed and sorted by that column, with one bucket per shuffle partition.
    """
    folder = create_scratch_folder(spark, "step")
    with scratch_scope():
        df = build()
        if bucket_by:
            return _write_bucketed(df, folder, bucket_by)
        df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _write_bucketed(rows: DataFrame, folder: str, column: str) -> DataFrame:
    """Write a bucketed table. Bucketing needs a catalog entry, which can be dropped once the DataFrame is resolved."""
    spark = rows.sparkSession
    name = f"claimloom_step_{uuid4().hex}"
    rows.write.bucketBy(get_shuffle_partitions(spark), column).sortBy(
        column
    ).saveAsTable(name, "parquet", path=folder)
    try:
        return spark.table(name).toDF(*rows.columns)
    finally:
        spark.sql(f"DROP TABLE {name}")
