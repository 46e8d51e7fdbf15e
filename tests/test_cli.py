"""Tests for CLI commands not already covered by the job tests. All file contents are synthetic."""

from datetime import date

import pytest

from claimloom.cli import main
from claimloom.definitions import build_definition_sql
from claimloom.jobs.register import ClaimRegister
from tests.helpers import assert_rows_equal, read_csv_rows, run_sql, write_extracts

pytestmark = pytest.mark.usefixtures("spark")


def test_query(sample, tmp_path):
    main(["query", "clean_claim_links", "--input", sample, "--output", str(tmp_path)])
    assert (
        len(read_csv_rows(tmp_path))
        == run_sql(sample, build_definition_sql("clean_claim_links")).num_rows
    )


def test_missing_input_exits_with_clear_error(tmp_path):
    with pytest.raises(SystemExit, match="no such file or folder"):
        main(["legacy", "--input", f"{tmp_path}/nowhere", "--output", str(tmp_path)])


def test_header_mappings_are_read_from_file(empty, tmp_path):
    (tmp_path / "map.csv").write_text("Key,Old Id\n")
    (tmp_path / "wordings.toml").write_text(
        '[key_map]\nKey = "legacy_key"\n"Old Id" = "benefit_id"\n'
    )
    source_args = [
        "--csv",
        f"key_map={tmp_path}/map.csv",
        "--wordings",
        f"{tmp_path}/wordings.toml",
    ]
    with pytest.raises(SystemExit, match="missing columns new_benefit_id$"):
        main(["refresh", "--input", empty, *source_args, "--output", f"{tmp_path}/out"])


def test_load_ingests_available_reports(spark, tmp_path):
    (tmp_path / "open").mkdir()
    (tmp_path / "open" / "june.csv").write_text(
        "Open claims\n\n\nMember Number,Run Date\n7,8/06/2019\n"
    )
    main(
        [
            "load",
            "claim_reports",
            "--deliveries",
            str(tmp_path),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    reports_df = spark.read.parquet(f"{tmp_path}/out/claim_reports.parquet")
    assert_rows_equal(
        reports_df.select("file_name", "member_number", "run_date"),
        [("open/june.csv", "7", date(2019, 6, 8))],
    )


def test_merge_and_tender(spark, tmp_path):
    dates = [date(2018, 1, 1), date(2019, 1, 1)]
    input_dir = write_extracts(
        tmp_path,
        claim_register=[{"member_number": "1", "decision_date": day} for day in dates],
    )
    register_path = f"{input_dir}/claim_register.parquet"
    main(["merge", register_path, register_path, "--output", f"{tmp_path}/stored"])
    assert_rows_equal(
        ClaimRegister(spark, f"{tmp_path}/stored")
        .claims()
        .select("row_no", "versions"),
        [(2, 2)],
    )
    main(
        [
            "tender",
            "--claims",
            register_path,
            "--end",
            "2019-06-30",
            "--years",
            "1",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/tender_claims.parquet").select("row_no"),
        [(2,)],
    )


def test_train(sample, tmp_path):
    main(["train", "income_duration", "--input", sample, "--output", str(tmp_path)])
    assert {path.name for path in tmp_path.iterdir()} == {
        "model",
        "quality.csv",
        "scores.parquet",
        "scores.csv",
    }
