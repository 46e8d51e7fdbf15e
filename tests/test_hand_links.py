"""Test linking external payment totals to claims using a manual mapping sheet. All claims and links are synthetic."""

from datetime import date

from claimloom.cli import main
from claimloom.definitions import prepend_definitions
from claimloom.jobs.current import run_manual_link_job
from claimloom.sources.extracts import Extracts
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    read_csv_rows,
    make_df,
    run_sql,
    write_extracts,
)
from tests.test_workbooks import write_workbook
from tests.test_worked_audits import external_payment_row, sheet_payment_row
from tests.test_worked_examples import benefit_row


def test_each_total_is_linked_once_or_reported_and_rerun_clears_stale_exceptions(
    spark, tmp_path
):
    external_ids = dict(
        a="sole",
        b1="hand",
        b2="hand",
        c1="both",
        c2="both",
        d1="idle",
        d2="idle",
        e=None,
    )
    benefits = [
        benefit_row(name, name, "Life Cover", 1, external_claim=claim_id)
        for name, claim_id in external_ids.items()
    ]
    totals = {"sole": 1, "hand": 20, "both": 300, "idle": 4000, "nobody": 50000}
    input_dir = write_extracts(
        tmp_path / "in",
        benefits=[
            *benefits,
            benefit_row("folded into b2", "b2", "Additional Life Cover", 2),
        ],
        payment_lines=[
            sheet_payment_row("b2", 5),
            *(external_payment_row(*total) for total in totals.items()),
        ],
    )
    links = [
        ("sole", "e"),
        *[("hand", "folded into b2")] * 2,
        ("both", "c1"),
        ("both", "c2"),
        *[("idle", "a")] * 2,
    ]
    workbook = write_workbook(
        tmp_path / "links.xlsx",
        {"Links": [("External Claim", "Benefit Id"), *links, (None, "e")]},
    )
    main(
        [
            "hand-link",
            "--input",
            input_dir,
            "--links",
            workbook,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/out/hand_linked_claims.parquet")
    paid_date = date(2019, 8, 1)
    unpaid_states = {
        "b1": "elsewhere",
        "c1": "conflict",
        "c2": "conflict",
        "d1": "unnamed",
        "d2": "unnamed",
        "e": "none",
    }
    assert_rows_equal(
        output_df.select("benefit_id", "link_state", "amount_paid", "processed_date"),
        [
            ("a", "linked", 1, paid_date),
            ("b2", "by_hand", 25, paid_date),
            *((*row, 0, None) for row in unpaid_states.items()),
        ],
    )
    unlinked_totals = read_csv_rows(
        tmp_path / "out/exceptions/unattached_external_totals"
    )
    assert [(row["external_claim"], row["reason"]) for row in unlinked_totals] == [
        ("both", "conflict"),
        ("nobody", "unmatched"),
        ("idle", "unnamed"),
    ]
    assert read_csv_rows(tmp_path / "out/exceptions/idle_hand_links") == [
        {"external_claim": "idle", "benefit_id": "a"}
    ]

    corrected_links_df = make_df(
        spark,
        "external_claim string, benefit_id string",
        [("hand", "b1"), ("both", "c1"), ("idle", "d2")],
    )
    rerun_df = run_manual_link_job(
        Extracts(spark, input_dir), corrected_links_df, f"{tmp_path}/out"
    )
    assert_rows_equal(rerun_df.selectExpr("sum(external_paid)"), [(4321,)])
    assert [
        row["external_claim"] for row in read_csv_rows(tmp_path / "out/exceptions")
    ] == ["nobody"]


def test_links_to_any_benefit_in_a_case_match_reference_sql(spark, awkward, tmp_path):
    links_sql = """
        SELECT one.external_claim, other.benefit_id FROM benefits one JOIN benefits other USING (case_number)
        WHERE (one.row_no + other.row_no) % 3 = 0"""
    links_df = spark.createDataFrame(run_sql(awkward, links_sql))
    period_sql = "SELECT DATE '2019-09-30' AS end_date"
    expected_sql = prepend_definitions(
        "SELECT * FROM hand_linked_claims",
        hand_links=links_sql,
        reporting_period=period_sql,
    )
    result_df = run_manual_link_job(Extracts(spark, awkward), links_df, str(tmp_path))
    assert_matches_sql(result_df, awkward, expected_sql)
    assert result_df.select("link_state").distinct().count() == 6
