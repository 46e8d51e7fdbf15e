"""Tests for staff-editable rule settings: their effects, the stages they invalidate, and the impact report."""

import shutil
from dataclasses import fields
from datetime import date

import pytest

from claimloom.cli import main
from claimloom.jobs import quality
from claimloom.jobs.audits import run_rule_impact_job
from claimloom.options import DEFAULT_RULES, RuleSettings
from claimloom.plans.quality.checking import find_rule_violations
from claimloom.plans.quality.rules import all_rules
from claimloom.sources.extracts import Extracts
from tests.helpers import (
    assert_rows_equal,
    read_csv_rows,
    make_extract_df,
    write_extracts,
)
from tests.test_staging import snapshot_files
from tests.test_worked_audits import LOOKUPS, register_row, sheet_payment_row
from tests.test_worked_examples import benefit_row, open_claim_row

RULE_OVERRIDES = """
placeholder_names = { add = ["Test"], remove = ["bulk"] }
valid_payment_statuses = ["Draft"]
undecided_statuses.add = ["On Hold"]
descoped_reasons.add = ["Recovered"]
folded_outcomes = []
"""


def test_overrides_replace_or_edit_lists_and_ignore_order():
    edited_rules = DEFAULT_RULES.edited(
        folded_outcomes={"add": ["Admit", "Paid"], "remove": ["Decline"]},
        admit_outcomes=[],
    )
    assert (edited_rules.folded_outcomes, edited_rules.paying_outcomes) == (
        ("Admit", "Withdraw", "Paid"),
        ("Ex-Gratia",),
    )
    reordered_rules = DEFAULT_RULES.edited(
        folded_outcomes=["Withdraw", "Decline", "Admit", "Admit"]
    )
    assert reordered_rules.of_stage("current") == DEFAULT_RULES.of_stage("current")


def test_every_setting_belongs_to_one_stage():
    setting_names = [
        name
        for stage in ("legacy", "current", "quality")
        for name in DEFAULT_RULES.of_stage(stage)
    ]
    assert setting_names == [setting.name for setting in fields(RuleSettings)]


@pytest.mark.parametrize(
    ("edits", "message"),
    [
        ({"folded": []}, "unknown rule settings: folded"),
        ({"folded_outcomes": "Admit"}, "takes a list of texts"),
        ({"folded_outcomes": {"remove": ["admit"]}}, "has no 'admit'"),
        ({"folded_outcomes": {"drop": ["Admit"]}}, "only be edited by"),
        ({"earliest_date": "2011"}, "must be a date"),
    ],
)
def test_rejects_invalid_overrides(edits, message):
    with pytest.raises(ValueError, match=message):
        DEFAULT_RULES.edited(**edits)


def test_outcome_overrides_apply_to_quality_rules(spark):
    outcomes = ["admit", "ex_gratia", "decline", "withdraw", "undetermined"]
    paid_by_outcome = dict(zip(outcomes, [None, None, 1, 1, 1]))
    claims = [
        register_row("1", outcome=name, amount_paid=amount, benefit_amount=1)
        for name, amount in paid_by_outcome.items()
    ]
    register_df = make_extract_df(spark, "claim_register", *claims)
    edited_rules = DEFAULT_RULES.edited(
        **{f"{name}_outcomes": [name] for name in outcomes}, earliest_date=date.max
    )
    before_df, after_df = (
        find_rule_violations(register_df, all_rules(rules))
        for rules in (DEFAULT_RULES, edited_rules)
    )
    date_violations = [
        (row_no, rule_no) for row_no in range(1, 6) for rule_no in (30, 31)
    ]
    new_violations_df = after_df.exceptAll(before_df).select("row_no", "rule_no")
    assert_rows_equal(
        new_violations_df,
        [(1, 20), (2, 20), (3, 21), (4, 21), (5, 21), (5, 13), *date_violations],
    )


@pytest.fixture(scope="module")
def compared(spark, tmp_path_factory):
    """Return a folder containing synthetic extracts and their impact report for ``RULE_OVERRIDES``."""
    folder = tmp_path_factory.mktemp("impact")
    write_extracts(
        folder / "in",
        lookup_sheets=LOOKUPS,
        open_claims=[
            open_claim_row("1", last_name="Bulk"),
            open_claim_row("2", last_name="Bulk"),
            open_claim_row("3", first_name="TEST"),
        ],
        benefits=[
            benefit_row("core", "A", "Life Cover", 2),
            benefit_row("extra", "A", "Additional Life Cover", 3),
            benefit_row(
                "held",
                "B",
                "Life Cover",
                4,
                status="On Hold",
                closed_reason="Recovered",
            ),
        ],
        payment_headers=[
            {"payment_name": "P", "status": "Draft", "processed_date": "1/07/2019"}
        ],
        payment_lines=[
            sheet_payment_row("held", 5),
            {
                "source": "system",
                "payment_name": "P",
                "benefit_id": "core",
                "amount": 70,
            },
        ],
    )
    (folder / "edits.toml").write_text(RULE_OVERRIDES)
    main(
        [
            "impact",
            "--input",
            f"{folder}/in",
            "--edits",
            f"{folder}/edits.toml",
            "--output",
            f"{folder}/out",
        ]
    )
    shutil.copytree(folder / "out/rule_impact.csv", folder / "first report")
    return folder


def test_impact_report_shows_effect_of_each_override(compared):
    report = read_csv_rows(compared / "first report")
    assert [
        tuple(row.values())
        for row in report
        if row["measure"] in ("descoped", "outcome")
    ] == [
        ("descoped", "Recovered", "0", "1", "0.00", "5.00"),
        ("outcome", "Admit", "1", "2", "0.00", "70.00"),
        ("outcome", "Needs Investigation", "2", "2", "5.00", "0.00"),
        ("outcome", "Under Assessment", "0", "1", "0.00", "5.00"),
    ]
    run_outputs = (
        read_csv_rows(compared / f"out/{run}/quality/checked_claims.csv")
        for run in ("before", "after")
    )
    assert [{row["member_number"] for row in rows} for rows in run_outputs] == [
        {"", "3"},
        {"", "1", "2"},
    ]


def test_override_rebuilds_only_affected_stages_and_preserves_baseline(
    spark, compared, caplog, monkeypatch
):
    extracts = Extracts(spark, f"{compared}/in")

    def run_with_overrides(**overrides):
        caplog.clear()
        with caplog.at_level("INFO", "claimloom"):
            impact_df = run_rule_impact_job(
                extracts, f"{compared}/out", DEFAULT_RULES.edited(**overrides)
            )
        return {
            line.partition("/out/")[2]
            for line in caplog.messages
            if line.startswith("Building")
        }, impact_df

    baseline_snapshot = snapshot_files(compared / "out/before")
    rebuilt_stages, impact_df = run_with_overrides()
    assert not rebuilt_stages and not impact_df.isEmpty()
    assert impact_df.filter(
        "rows_before != rows_after OR paid_before != paid_after"
    ).isEmpty()
    assert run_with_overrides(earliest_date=date(2011, 1, 1))[0] == {"after/quality"}
    assert run_with_overrides(placeholder_names=[])[0] == {
        "after/legacy",
        "after/bind",
        "after/quality",
    }
    monkeypatch.setattr(quality, "ranked_messages", None)
    with pytest.raises(TypeError):
        run_with_overrides(decline_outcomes=[])
    assert snapshot_files(compared / "out/before") == baseline_snapshot


def test_cli_overrides_rule_settings(spark, tmp_path):
    folder = write_extracts(
        tmp_path, claim_register=[register_row("1", outcome="Transferred")]
    )
    command = [
        "quality",
        "--claims",
        f"{folder}/claim_register.parquet",
        "--output",
        f"{tmp_path}/out",
    ]
    main(
        [
            *command,
            "--add",
            "undetermined_outcomes=Transferred",
            "--earliest-date",
            "2100-01-01",
        ]
    )
    messages = {
        row["message"] for row in read_csv_rows(tmp_path / "out/exception_counts.csv")
    }
    assert {"Decision Date without Outcome", "Incorrect Date Incurred"} <= messages
    with pytest.raises(SystemExit, match="has no 'Transferred' to remove"):
        main([*command, "--remove", "undetermined_outcomes=Transferred"])
