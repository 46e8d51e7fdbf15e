"""Tests that staged outputs replace their previous versions together, and only after every write succeeds."""

import shutil

import pyarrow.parquet as pq
import pytest

from claimloom.cli import main
from claimloom.sources import staging
from claimloom.sources.staging import SUPERSEDED, restore_output
from claimloom.sources.tables import publish, write_csv, write_exceptions, write_table
from tests.helpers import assert_rows_equal, read_csv_rows


def snapshot_files(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def make_failing_df(spark):
    """Return a DataFrame that raises on its last row, after the other rows have been written."""
    return spark.range(0, 4000, 1, 1).selectExpr(
        "if(id < 3999, id, raise_error('lost power')) AS id"
    )


WRITERS = {
    "table": lambda df, folder: write_table(df, f"{folder}/claims.parquet"),
    "csv": lambda df, folder: write_csv(df, f"{folder}/claims.csv"),
    "exceptions": lambda df, folder: write_exceptions(
        df, f"{folder}/faults", kind="'odd'"
    ),
    "both forms": lambda df, folder: publish(df, str(folder), "claims"),
}


@pytest.mark.parametrize("write", WRITERS.values(), ids=WRITERS)
def test_failed_write_preserves_existing_output(spark, tmp_path, write):
    write(spark.range(3), tmp_path)
    snapshot = snapshot_files(tmp_path)
    with pytest.raises(Exception, match="lost power"):
        write(make_failing_df(spark), tmp_path)
    assert snapshot_files(tmp_path) == snapshot


def test_failed_report_preserves_existing_table(spark, tmp_path):
    publish(
        spark.range(3), str(tmp_path), "claims", counts=lambda df: df.groupBy().count()
    )
    snapshot = snapshot_files(tmp_path)
    with pytest.raises(Exception, match="lost power"):
        publish(
            spark.range(5),
            str(tmp_path),
            "claims",
            counts=lambda df: make_failing_df(spark),
        )
    assert snapshot_files(tmp_path) == snapshot and read_csv_rows(
        tmp_path / "counts.csv"
    ) == [{"count": "3"}]


@pytest.mark.parametrize("refused", range(4))
def test_failed_rename_rolls_back_outputs(spark, tmp_path, monkeypatch, refused):
    publish(spark.range(3), str(tmp_path), "claims")
    snapshot = snapshot_files(tmp_path)
    original_move = staging.move
    attempts = iter(range(99))

    def flaky_move(*args):
        if next(attempts) == refused:
            raise OSError("refused")
        original_move(*args)

    monkeypatch.setattr(staging, "move", flaky_move)
    with pytest.raises(OSError, match="refused"):
        publish(spark.range(5), str(tmp_path), "claims")
    assert snapshot_files(tmp_path) == snapshot


def test_publish_overwrites_its_source_table_and_keeps_previous_version(
    spark, tmp_path
):
    original_df = publish(spark.range(2), str(tmp_path), "claims")
    assert_rows_equal(
        publish(original_df.selectExpr("id + 10 AS id"), str(tmp_path), "claims"),
        [(10,), (11,)],
    )
    assert sorted(row["id"] for row in read_csv_rows(tmp_path / "claims.csv")) == [
        "10",
        "11",
    ]
    assert {path.name for path in tmp_path.iterdir()} == {
        "claims.parquet",
        "claims.csv",
        SUPERSEDED,
    }
    (previous_version,) = (tmp_path / SUPERSEDED).iterdir()
    assert_rows_equal(pq.read_table(previous_version / "claims.parquet"), [(0,), (1,)])
    assert len(read_csv_rows(previous_version)) == 2


def visible_files(folder):
    """Return file contents keyed by path relative to ``folder``, excluding hidden paths that start with ``_``."""
    contents_by_path = {
        str(path.relative_to(folder)): content
        for path, content in snapshot_files(folder).items()
    }
    return {
        path: content
        for path, content in contents_by_path.items()
        if not path.startswith("_")
    }


def test_restore_recovers_from_crash_after_any_rename(spark, tmp_path, monkeypatch):
    """Simulate a writer crash after each rename by copying the output folder at that point."""
    output = tmp_path / "output"
    original_move = staging.move
    crash_folders = []
    publish(spark.range(3), str(output), "claims")
    snapshot = visible_files(output)

    def move_and_snapshot(*args):
        original_move(*args)
        crash_folders.append(
            shutil.copytree(output, tmp_path / str(len(crash_folders)))
        )

    with monkeypatch.context() as patch:
        patch.setattr(staging, "move", move_and_snapshot)
        publish(spark.range(5), str(output), "claims")
    assert len(crash_folders) == 4
    for folder in crash_folders:
        assert visible_files(folder) != snapshot
        restore_output(spark, f"{folder}/claims.parquet")
        assert visible_files(folder) == snapshot


def test_restores_any_version_without_data_loss(spark, tmp_path, capsys):
    snapshots = []
    output_args = ["claims.csv", "--output", str(tmp_path)]
    for row_count in (1, 2, 3):
        publish(spark.range(row_count), str(tmp_path), "claims")
        snapshots.append(visible_files(tmp_path))
    contents = sorted(snapshot_files(tmp_path).values())
    main(["versions", *output_args])
    first_version, _ = capsys.readouterr().out.split()
    for version_args, expected_index in [
        ([], 1),
        ([], 2),
        (["--version", first_version], 0),
    ]:
        main(["restore", *output_args, *version_args])
        assert visible_files(tmp_path) == snapshots[expected_index]
    assert sorted(snapshot_files(tmp_path).values()) == contents
    with pytest.raises(SystemExit, match="has no version"):
        main(["restore", *output_args, "--version", first_version])
    with pytest.raises(SystemExit, match="has no earlier version"):
        main(["restore", "other.csv", "--output", str(tmp_path)])
