"""Tests for batch job outputs, overwrite behavior and incremental refresh."""

import csv
import shutil
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimloom.cli import main
from claimloom.definitions import build_definition_sql
from claimloom.jobs import current, quality
from claimloom.jobs.bind import run_bind_job, run_scheme_list_job
from claimloom.jobs.current import ReviewError, run_current_job
from claimloom.jobs.quality import run_tender_job
from claimloom.jobs.refresh import run_refresh
from claimloom.operators.columns import nullify_missing_strings
from claimloom.options import DEFAULT_OPTIONS, StageOptions
from claimloom.periods import DEFAULT_DATES
from claimloom.plans.current.queries import additional_review_list
from claimloom.plans.quality.checking import add_exception_columns
from claimloom.sources import storage
from claimloom.sources.extracts import Extracts
from claimloom.sources.schemas import CLAIM_REGISTER
from claimloom.sources.tables import InputError
from tests.helpers import (
    assert_rows_equal,
    read_csv_rows,
    make_extract_df,
    run_sql,
    write_extracts,
    write_report,
)
from tests.test_worked_audits import LOOKUPS, sheet_payment_row
from tests.test_worked_examples import benefit_row, closed, open_claim_row


@pytest.fixture(scope="module")
def refreshed(spark, awkward, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("refreshed")
    main(["refresh", "--input", awkward, "--output", str(output_dir)])
    return output_dir


@pytest.mark.parametrize(
    ("location", "name"),
    [
        ("legacy/clean_open.csv", "clean_open_claims"),
        ("legacy/clean_old.csv", "clean_old_claims"),
        ("legacy/clean_closed.csv", "clean_closed_claims"),
        ("legacy/clean_payments.csv", "consolidate_legacy_payments"),
        ("legacy/legacy_claims.csv", "legacy_claims_job"),
        ("current/current_claims.csv", "current_claims_job"),
        ("review/possible_duplicate_claims.csv", "possible_duplicate_pieces"),
        ("review/duplicate_benefit_flags.csv", "duplicate_benefit_flags"),
        ("review/additional_review_list.csv", "additional_review_list"),
        ("current/exceptions/unmatched_sheet_payments", "unmatched_sheet_payments"),
        (
            "current/exceptions/descoped_benefits_with_payment",
            "descoped_benefits_with_payment",
        ),
        ("bind/bound_claims.csv", "bind_claims_job"),
    ],
)
def test_refresh_writes_each_csv_output(refreshed, awkward, location, name):
    actual_rows = read_csv_rows(refreshed / location)
    expected = run_sql(awkward, build_definition_sql(name))
    assert list(actual_rows[0]) == expected.column_names
    string_columns = {
        name: pa.array([row[name] or None for row in actual_rows], pa.string())
        for name in expected.column_names
    }
    expected_rows = [
        tuple(None if cell == "" else cell for cell in row.values())
        for row in expected.to_pylist()
    ]
    assert_rows_equal(pa.table(string_columns).cast(expected.schema), expected_rows)


def test_unmatched_payments_are_partitioned_by_sheet(refreshed):
    partition_dirs = list(
        refreshed.glob("current/exceptions/unmatched_sheet_payments/sheet=*")
    )
    assert [
        len({row["sheet_name"] for row in read_csv_rows(path)})
        for path in partition_dirs
    ] == [1, 1, 1, 1]


def test_row_counts_before_and_after_linking_are_reported(refreshed, awkward):
    queries = {
        "legacy": "legacy_claims_job",
        "current": "current_claims_job",
        "link": "clean_claim_links",
        "migrated": "link_legacy_claims",
        "current_only": "current_only_claims",
        "bound": "bind_claims_job",
    }
    expected = {
        f"{label}_rows": str(run_sql(awkward, build_definition_sql(name)).num_rows)
        for label, name in queries.items()
    }
    assert read_csv_rows(refreshed / "bind/row_counts.csv") == [expected]


def test_bind_job_reports_row_counts_without_count_action(
    spark, refreshed, awkward, tmp_path, monkeypatch
):
    stage_paths = (
        f"{refreshed}/{name}/{name}_claims.parquet" for name in ("legacy", "current")
    )
    monkeypatch.setattr(type(spark.range(1)), "count", None)
    run_bind_job(spark, *stage_paths, f"{awkward}/claim_links.parquet", str(tmp_path))
    assert read_csv_rows(tmp_path / "row_counts.csv") == read_csv_rows(
        refreshed / "bind/row_counts.csv"
    )


def test_exception_counts_are_sorted_descending(refreshed):
    counts = [
        int(row["cases"])
        for row in read_csv_rows(refreshed / "quality/exception_counts.csv")
    ]
    assert len(counts) > 10 and counts == sorted(counts, reverse=True)
    assert {
        row["reviewed_flag"]
        for row in read_csv_rows(refreshed / "quality/checked_claims.csv")
    } == {""}


def test_stage_results_match_for_csv_and_parquet_inputs(
    spark, refreshed, awkward, tmp_path
):
    table_args = [
        "--legacy-table",
        f"{refreshed}/legacy/legacy_claims.csv",
        "--key-map",
        f"{awkward}/claim_links.parquet",
    ]
    main(
        [
            "bind",
            *table_args,
            "--current-table",
            f"{refreshed}/current/current_claims.csv",
            "--output",
            str(tmp_path),
        ]
    )
    assert_rows_equal(
        *(
            spark.read.parquet(f"{path}/bound_claims.parquet")
            for path in (tmp_path, refreshed / "bind")
        )
    )
    assert read_csv_rows(tmp_path / "row_counts.csv") == read_csv_rows(
        refreshed / "bind/row_counts.csv"
    )
    main(
        [
            "quality",
            "--claims",
            f"{tmp_path}/bound_claims.csv",
            "--output",
            str(tmp_path),
        ]
    )
    bound_df = nullify_missing_strings(
        spark.read.parquet(f"{tmp_path}/bound_claims.parquet")
    )
    checked_df = spark.read.parquet(f"{tmp_path}/checked_claims.parquet")
    assert_rows_equal(checked_df.drop("reviewed_flag"), add_exception_columns(bound_df))


def test_refresh_rebuilds_only_stale_failed_or_corrupt_stages(
    spark, awkward, tmp_path, monkeypatch, caplog
):
    input_dir = shutil.copytree(awkward, tmp_path / "inputs")

    def refresh_and_track_rebuilds(dates=DEFAULT_DATES, options=DEFAULT_OPTIONS):
        caplog.clear()
        with caplog.at_level("INFO", "claimloom"):
            result_df = run_refresh(
                Extracts(spark, str(input_dir)), f"{tmp_path}/out", dates, options
            )
        return {
            line.rsplit("/")[-1]
            for line in caplog.messages
            if line.startswith("Building")
        }, result_df

    def raise_os_error(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(quality, "ranked_messages", raise_os_error)
        refresh_and_track_rebuilds()
    rebuilt_stages, result_df = refresh_and_track_rebuilds()
    assert rebuilt_stages == {"quality"}
    assert_rows_equal(
        result_df, run_sql(awkward, build_definition_sql("full_refresh_job"))
    )
    assert refresh_and_track_rebuilds()[0] == set()

    next(tmp_path.glob("out/quality/checked_claims.parquet/part-*")).write_text(
        "cut short"
    )
    assert refresh_and_track_rebuilds()[0] == {"quality"}

    pq.write_table(
        pq.read_table(input_dir / "claim_links.parquet").slice(100),
        input_dir / "claim_links.parquet",
    )
    rebuilt_stages, result_df = refresh_and_track_rebuilds()
    assert rebuilt_stages == {"bind", "quality"}
    assert_rows_equal(
        result_df, run_sql(str(input_dir), build_definition_sql("full_refresh_job"))
    )

    dates = replace(DEFAULT_DATES, end=date(2019, 9, 30))
    current_and_downstream = {"current", "review", "bind", "quality"}
    assert refresh_and_track_rebuilds(dates)[0] == current_and_downstream
    assert (
        refresh_and_track_rebuilds(dates, StageOptions(strip_sheet_ids=True))[0]
        == current_and_downstream
    )
    exclusion_options = StageOptions(
        strip_sheet_ids=True, excluded_statuses=("Denied",), drop_excluded=True
    )
    assert refresh_and_track_rebuilds(dates, exclusion_options)[0] == {
        "legacy",
        *current_and_downstream,
    }


def test_review_failure_preserves_checked_claims_and_retry_rebuilds_only_review(
    spark, awkward, tmp_path, caplog
):
    def raise_memory_error(benefits):
        raise MemoryError("too large")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        ReviewError, match="do not depend on it"
    ):
        patch.setattr(current, "possible_duplicates_in_pieces", raise_memory_error)
        patch.setattr(storage, "_shared_root", lambda spark: f"{tmp_path}/scratch")
        run_refresh(Extracts(spark, awkward), f"{tmp_path}/out")
    assert not list((tmp_path / "scratch").iterdir())
    checked_df = spark.read.parquet(
        f"{tmp_path}/out/quality/checked_claims.parquet"
    ).drop("reviewed_flag")
    assert_rows_equal(
        checked_df, run_sql(awkward, build_definition_sql("full_refresh_job"))
    )
    caplog.clear()
    with caplog.at_level("INFO", "claimloom"):
        run_refresh(Extracts(spark, awkward), f"{tmp_path}/out")
    assert [line for line in caplog.messages if line.startswith("Building")] == [
        f"Building {tmp_path}/out/review"
    ]


def test_benefit_without_id_joins_to_unlinked_claims_and_is_reported(spark, tmp_path):
    tables = {
        "benefits": [benefit_row("NA", "A", "x", 1)],
        "payment_lines": [sheet_payment_row("NA", 5)],
        "lookup_sheets": LOOKUPS,
    }
    input_dir = write_extracts(
        tmp_path / "in",
        open_claims=[open_claim_row("1"), open_claim_row("2")],
        **tables,
    )
    checked_df = run_refresh(Extracts(spark, input_dir), f"{tmp_path}/out")
    assert_rows_equal(
        checked_df.select("member_number", "benefit_id", "amount_paid"),
        [("1", None, 5), ("2", None, 5)],
    )
    exceptions = read_csv_rows(tmp_path / "out/bind/exceptions/benefits_without_id")
    assert [(row["benefit_id"], row["amount_paid"]) for row in exceptions] == [
        ("NA", "5.00")
    ]
    main(["lineage", "--input", input_dir, "--output", f"{tmp_path}/lineage"])
    assert [
        (row["fate"], row["bound_rows"]) for row in read_csv_rows(tmp_path / "lineage")
    ] == [("id_lost", "2")]
    main(["review", "--input", input_dir, "--output", f"{tmp_path}/review"])
    assert (
        read_csv_rows(tmp_path / "review")
        == read_csv_rows(tmp_path / "out/review/claims_review.csv")
        != []
    )


def test_scheme_list_and_restate_accept_all_stage_options(spark, tmp_path):
    input_dir = write_extracts(
        tmp_path / "in",
        lookup_sheets=LOOKUPS,
        closed_claims=[closed("1", decision="Test", scheme_number="S"), closed("2")],
        benefits=[benefit_row("B1", "A", "x", 1)],
        case_records=[{"kind": "policy", "case_number": "A", "scheme_number": "S"}],
        payment_lines=[sheet_payment_row("B1 ", 5)],
    )
    options = [
        "--drop-excluded",
        "--strip-sheet-ids",
        "--excluded-status",
        "Approved",
        "--external-payments",
    ]
    main(
        [
            "scheme-list",
            "trustee_review",
            "--input",
            input_dir,
            *options,
            "--output",
            str(tmp_path),
        ]
    )
    for output_name in ("bound_claims.csv", "exceptions"):
        rows = read_csv_rows(tmp_path / "list=trustee_review" / output_name)
        assert [(row["benefit_id"], row["amount_paid"]) for row in rows] == [
            ("B1", "5.00")
        ]
    main(
        [
            "restate",
            "--input",
            input_dir,
            "--before=--drop-excluded",
            *options,
            "--output",
            str(tmp_path),
        ]
    )
    changed_rows = read_csv_rows(tmp_path / "changed_claims.csv")
    assert [(row["benefit_id"], row["changed_columns"]) for row in changed_rows] == [
        ("B1", "amount_paid")
    ]


def test_csv_register_preserves_row_numbers_amounts_and_extra_columns(spark, tmp_path):
    input_row = {
        "row_no": 7,
        "benefit_amount": "0.10",
        "outcome": "Under Assessment",
        "salary": 9,
        "Seen By": "a, b",
    }
    with (tmp_path / "register.csv").open("w", newline="") as file:
        writer = csv.DictWriter(
            file, dict.fromkeys([*CLAIM_REGISTER.names, *input_row])
        )
        writer.writeheader()
        writer.writerow(input_row)
    for command in ("quality", "tender"):
        main(
            [command, "--claims", f"{tmp_path}/register.csv", "--output", str(tmp_path)]
        )
    checked_row = spark.read.parquet(f"{tmp_path}/checked_claims.parquet").first()
    tender_row = spark.read.parquet(f"{tmp_path}/tender_claims.parquet").first()
    assert (checked_row.salary, checked_row["Seen By"]) == ("9", "a, b")
    for claim in (checked_row, tender_row):
        assert (claim.row_no, claim.benefit_amount) == (7, Decimal("0.10"))
        assert (
            "Missing Salary" not in claim.tender_exceptions
            and "Missing Gender" in claim.tender_exceptions
        )


def test_refresh_validates_all_inputs_before_writing(spark, awkward, tmp_path):
    extracts = Extracts(
        spark, awkward, tables={"claim_links": f"{awkward}/benefits.parquet"}
    )
    with pytest.raises(InputError, match="column legacy_key is missing"):
        run_refresh(extracts, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_rerun_removes_stale_exceptions(spark, refreshed, empty, tmp_path):
    output_dir = shutil.copytree(refreshed / "current", tmp_path / "current")
    (output_dir / "notes.txt").write_text("not the job's")
    assert run_current_job(Extracts(spark, empty), str(output_dir)).count() == 0
    assert not list((output_dir / "exceptions").rglob("*.csv"))
    assert (output_dir / "notes.txt").exists()


def test_externally_paid_claims_from_csv_bind_without_legacy_claims(
    spark, sample, empty, tmp_path
):
    csv_arg = f"benefits={write_report(tmp_path, sample, 'benefits')}"
    main(
        [
            "current",
            "--input",
            sample,
            "--csv",
            csv_arg,
            "--external-payments",
            "--output",
            str(tmp_path),
        ]
    )
    main(["legacy", "--input", empty, "--output", str(tmp_path)])
    stage_paths = (
        f"{tmp_path}/{name}_claims.parquet" for name in ("legacy", "current")
    )
    bound_df = run_bind_job(
        spark, *stage_paths, f"{sample}/claim_links.parquet", str(tmp_path)
    )
    expected = run_sql(
        sample, build_definition_sql("current_claims_external_job")
    ).select(["benefit_id", "amount_paid"])
    assert_rows_equal(bound_df.select("benefit_id", "amount_paid"), expected)
    assert_rows_equal(bound_df.select("run_date").distinct(), [(date(2019, 12, 20),)])


def test_scheme_list_job_preserves_other_list_partitions(spark, awkward, tmp_path):
    main(["scheme-list", "other", "--input", awkward, "--output", str(tmp_path)])
    claim_count = spark.read.parquet(
        f"{tmp_path}/list=other/bound_claims.parquet"
    ).count()
    assert (
        run_scheme_list_job(
            Extracts(spark, awkward), "../it's unknown", str(tmp_path)
        ).count()
        == 0
    )
    assert len(list(tmp_path.iterdir())) == 2
    assert (
        len(read_csv_rows(tmp_path / "list=other/bound_claims.csv")) == claim_count > 0
    )


def test_tender_job_partitions_by_scheme_and_overwrites_previous_output(
    spark, tmp_path
):
    decision_dates = {
        "007": date(2019, 2, 28),
        "7": date(2019, 2, 27),
        "": date(2020, 3, 1),
        None: date(2019, 3, 1),
    }
    rows = [
        {"scheme_number": scheme, "decision_date": day}
        for scheme, day in decision_dates.items()
    ]
    claims_df = make_extract_df(spark, "claim_register", *rows)
    assert_rows_equal(
        run_tender_job(claims_df, str(tmp_path)).select("scheme_number"),
        zip(decision_dates),
    )
    run_tender_job(claims_df, str(tmp_path), date(2020, 2, 29), years=1)
    partitions = {path.name for path in tmp_path.glob("tender_claims.parquet/scheme=*")}
    assert partitions == {"scheme=007", "scheme=(empty)", "scheme=(none)"}


def test_review_list_is_sorted_by_case_number(spark, sample):
    case_numbers = [
        row.case_number for row in additional_review_list(spark, sample).collect()
    ]
    assert case_numbers == sorted(case_numbers)
