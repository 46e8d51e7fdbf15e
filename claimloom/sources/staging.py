"""Staged writes that replace published outputs only after the new ones are complete.

New outputs are written to a hidden staging directory next to the existing ones, then renamed into place. Replaced
outputs are not deleted. They move to ``_superseded/<time>`` in the same directory, which jobs and Spark reads ignore,
and stay there until their owner archives them or restores them with ``restore_output``.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from claimloom.sources.storage import exists, move, list_names, temporary_folder

SUPERSEDED = "_superseded"


@contextmanager
def replacing(spark: SparkSession, folder: str, *names: str) -> Iterator[str]:
    """Yield a staging directory for the outputs ``names``, then swap them all into ``folder`` on success.

    If the block or a rename fails, the existing outputs are preserved and the staged ones are discarded.
    """
    for name in names:
        require_safe_to_overwrite(spark, f"{folder}/{name}")
    with temporary_folder(spark, folder) as staging_folder:
        yield staging_folder
        _swap_outputs(spark, folder, staging_folder, names)


def list_superseded_versions(spark: SparkSession, location: str) -> list[str]:
    """List the backed-up versions of the output at ``location``, in the order they were superseded."""
    folder, name = _split_location(location)
    backup_root = f"{folder}/{SUPERSEDED}"
    return [
        version
        for version in list_names(spark, backup_root)
        if exists(spark, f"{backup_root}/{version}/{name}")
    ]


def restore_output(
    spark: SparkSession, location: str, version: str | None = None
) -> list[str]:
    """Restore a version from ``list_superseded_versions``, by default the latest, and return the restored names.

    Outputs that were replaced in the same swap are also restored, and the current outputs are backed up in turn,
    so a second call undoes the first. Use this to roll back a bad delivery, or to recover a directory whose writer was
    killed between two renames: wherever it stopped, the outputs return to their state before that run.
    """
    folder = _split_location(location)[0]
    versions = list_superseded_versions(spark, location)
    if not versions:
        raise FileNotFoundError(f"{location} has no earlier version")
    if version and version not in versions:
        raise FileNotFoundError(
            f"{location} has no version {version}, only {', '.join(versions)}"
        )
    backup_folder = f"{folder}/{SUPERSEDED}/{version or versions[-1]}"
    names = list_names(spark, backup_folder)
    for name in names:
        require_safe_to_overwrite(spark, f"{folder}/{name}")
    _swap_outputs(spark, folder, backup_folder, names)
    return names


def _swap_outputs(
    spark: SparkSession, folder: str, incoming: str, names: Sequence[str]
) -> None:
    """Back up all ``names`` that exist in ``folder`` before moving in their replacements from ``incoming``."""
    backup_folder = (
        f"{folder}/{SUPERSEDED}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid4().hex[:8]}"
    )
    backup_moves = [
        (folder, backup_folder, name)
        for name in names
        if exists(spark, f"{folder}/{name}")
    ]
    with ExitStack() as rollback:
        for source, target, name in [
            *backup_moves,
            *((incoming, folder, name) for name in names),
        ]:
            move(spark, f"{source}/{name}", f"{target}/{name}")
            rollback.callback(move, spark, f"{target}/{name}", f"{source}/{name}")
        rollback.pop_all()


def _split_location(location: str) -> tuple[str, str]:
    folder, _, name = (
        (location if "/" in location.rstrip("/") else f"./{location}")
        .rstrip("/")
        .rpartition("/")
    )
    return folder, name


@contextmanager
def place_for(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a write path for one output: ``location`` if empty or missing, else a staging path that replaces it."""
    folder, name = _split_location(location)
    if list_names(spark, location):
        with replacing(spark, folder, name) as staging_folder:
            yield f"{staging_folder}/{name}"
    else:
        yield location


def require_safe_to_overwrite(
    spark: SparkSession, location: str, folders: Collection[str] | None = None
) -> None:
    """Raise ``FileExistsError`` if ``location`` contains anything but Spark output files and partition directories.

    If given, ``folders`` lists the allowed partition columns.
    """
    for name in list_names(spark, location):
        column, separator, _ = name.partition("=")
        if not (
            name.startswith(("part-", "_", "."))
            or separator
            and (folders is None or column in folders)
        ):
            raise FileExistsError(
                f"{location} holds {name}, which is not part of an earlier output"
            )
