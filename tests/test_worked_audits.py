"""Tests for audits and reports against hand-calculated results. All people and files are synthetic."""

from datetime import date

import pytest

from claimloom.catalog import QUERIES
from claimloom.plans.linking.people import EVENT_DATE_COUNT_THRESHOLD
from tests.helpers import assert_rows_equal, write_extracts
from tests.test_worked_examples import (
    benefit_row,
    closed,
    open_claim_row,
    legacy_payment_row,
)

LOOKUPS = [
    {"sheet": "claim_type", "raw_type": "Income", "claim_type": "DII"},
    {"sheet": "claim_type", "raw_type": "Twice", "claim_type": "TPD"},
    {"sheet": "claim_type", "raw_type": "Twice", "claim_type": "TPD"},
    {"sheet": "outcome", "claim_type": "DII", "outcome": "Open"},
    {"sheet": "outcome", "claim_type": "DII", "decision": "Yes", "outcome": "Admitted"},
    {"sheet": "outcome", "claim_type": "DII", "decision": "Test", "outcome": "Exclude"},
    {"sheet": "scheme_list", "list_name": "trustee_review", "scheme_number": "S"},
]
MISALIGNED_NOTE = "SC DoE misaligned with Core/Additional Benefit - "
SAME_AMOUNT_NOTE = "Multiple BCs with the same Benefit Amount in the same Case - "
DOLLAR_PAIR_NOTE = "<Additional Benefit, Core Benefit> pair with $1 Sum Insured - "


@pytest.fixture
def result(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_extracts(tmp_path, lookup_sheets=LOOKUPS, **tables)
    )


def claim_return_row(member, source, **overrides):
    return {"member_number": member, "claim_type": "DII", "source": source, **overrides}


def sheet_payment_row(benefit_id, amount):
    return {"source": "sheet", "benefit_id": benefit_id, "amount": amount}


def external_payment_row(external_claim, amount):
    defaults = {"status": "PAID", "processed_date": "1/08/2019"}
    return {
        "source": "external",
        "external_claim": external_claim,
        "amount": amount,
        **defaults,
    }


def claim_link_row(member, benefit_id):
    return {"legacy_key": f"{member},DII", "benefit_id": benefit_id}


def register_row(member, **overrides):
    """Build a claim register row whose defaults pass every claims list validation rule."""
    return {
        "member_number": member,
        "claim_type": "TPD",
        "birth_date": date(1970, 1, 1),
        "event_date": date(2018, 1, 1),
        "notified_date": date(2018, 2, 1),
        "decision_date": date(2018, 3, 1),
        "outcome": "Admit",
        "cause": "Fall",
        "benefit_amount": 100,
        "amount_paid": 100,
        **overrides,
    }


def test_header_drift(result):
    headers = {
        "x/1": "A,B",
        "x/2": 'B," A "',
        "x/3": "A,A,c",
        "x/4": 'A,"B',
        "y/1": "c",
    }
    lines = [
        {"file_name": name, "line_no": 1, "line": header}
        for name, header in headers.items()
    ]
    assert_rows_equal(
        result("report_header_drift", report_lines=lines),
        [
            ("x/3", "A", "x", "repeated", 3),
            ("x/3", "B", "x", "missing", 2),
            ("x/3", "c", "x", "extra", 1),
        ],
    )


def test_duplicate_closed_claims(result):
    rows = [
        closed("1", amount_paid=10),
        closed("2", claim_type="Twice", amount_paid=7),
        closed("1"),
        closed("3"),
        closed("3", finalised_date="7/06/2019"),
    ]
    assert_rows_equal(
        result("duplicate_closed_claims", closed_claims=rows),
        [("1", "DII", 2, 2, 1, 3, 10), ("2", "TPD", 2, 1, 2, 2, 7)],
    )


def test_unclassified_claims(result):
    rows = [
        closed("1"),
        closed("2", closed_reason="Set up in error", amount_paid=3),
        closed("3", claim_type="Unknown", decision=""),
        closed("4", decision="Maybe", amount_paid=5),
        closed("5", decision="Maybe"),
    ]
    assert_rows_equal(
        result(
            "unclassified_legacy_claims",
            closed_claims=rows,
            legacy_payments=[legacy_payment_row("5", 6)],
        ),
        [
            ("DII", "Yes", "Set up in error", "set_up_in_error", 1, 3),
            (None, "NA", "NA", "no_type", 1, 0),
            ("DII", "Maybe", "NA", "no_outcome", 2, 11),
        ],
    )


def test_field_sources(result):
    old_layout_row = {
        "layout": "old",
        "member_number": "1",
        "claim_type": "DII",
        "waiting_period": 30,
    }
    sources_df = result(
        "legacy_field_sources",
        open_claims=[
            open_claim_row("1", gender="F"),
            open_claim_row("2", gender="F", waiting_period=60),
            open_claim_row("3"),
            old_layout_row,
        ],
        closed_claims=[
            closed("1", gender="M"),
            closed("2", gender="F"),
            closed("3", gender="M"),
            closed("4"),
        ],
    )
    assert_rows_equal(
        sources_df.filter("field IN ('gender', 'waiting_period')"),
        [
            ("gender", "open", "closed", 2, 1, 1, 1),
            ("waiting_period", "open", "old", 1, 1, 2, 0),
        ],
    )


def test_return_conflicts(result):
    returns = [
        claim_return_row(
            "1", "database", status="Admitted", event_date=date(2018, 1, 2)
        ),
        claim_return_row("1", "regulator1", status="Admit"),
        claim_return_row(
            "1",
            "regulator2",
            status="Fraud",
            claim_type="DII-Any",
            event_date=date(2018, 1, 2),
        ),
        *(
            claim_return_row("2", "regulator1", notified_date=date(2018, month, 1))
            for month in (3, 3, 11)
        ),
        *(claim_return_row(None, "regulator1", status=status) for status in "ab"),
    ]
    assert_rows_equal(
        result("return_conflicts", claim_returns=returns),
        [
            (
                "1",
                "DII",
                "outcome",
                2,
                "Admit",
                "Decline",
                "database,regulator1,regulator2",
            ),
            ("2", "DII", "notified_date", 2, "2018-03-01", "2018-11-01", "regulator1"),
        ],
    )


def test_paid_reconciliation(result):
    reconciled_df = result(
        "legacy_paid_reconciliation",
        closed_claims=[closed(member, amount_paid=10) for member in "1234"],
        legacy_payments=[
            legacy_payment_row("1", 4),
            legacy_payment_row("01", 6),
            legacy_payment_row("2", 7),
            legacy_payment_row("3", 1),
            legacy_payment_row("3", None),
            legacy_payment_row("5", 2),
        ],
    )
    assert_rows_equal(
        reconciled_df.drop("claim_type"),
        [
            ("1", 10, 10, 0, "equal"),
            ("2", 10, 7, 3, "different"),
            ("3", 10, None, 10, "unknown"),
            ("4", 10, None, 10, "report_only"),
            ("5", None, 2, -2, "ledger_only"),
        ],
    )


def test_uncounted_sheet_payments(result):
    lines = [
        sheet_payment_row("B1", 1),
        sheet_payment_row("B1 ", 2),
        sheet_payment_row("B\xa01", 4),
        sheet_payment_row(" B2", 8),
        sheet_payment_row(" B3", 16),
        sheet_payment_row("b1 ", 32),
    ]
    benefits = [
        benefit_row("B1", "A", "x", 1),
        benefit_row("B2", "B", "x", 1, business_type="Retail"),
    ]
    assert_rows_equal(
        result("uncounted_sheet_payments", benefits=benefits, payment_lines=lines),
        [("B1", 2, 6, "A")],
    )


def test_line_dispositions(result):
    def line_row(
        amount, processed_date="8/06/2019", benefit_id="group", payment_name="P"
    ):
        payment_fields = {
            "payment_name": payment_name,
            "processed_date": processed_date,
        }
        return {
            "source": "system",
            "benefit_id": benefit_id,
            "amount": amount,
            **payment_fields,
        }

    dispositions_df = result(
        "payment_line_disposition",
        benefits=[
            benefit_row("group", "A", "x", 1),
            benefit_row("gap", "A", "x", 1),
            benefit_row("own", "B", "x", 1, business_type=None),
        ],
        payment_headers=[
            {"payment_name": "P", "status": "Approved"},
            {"payment_name": "D", "status": "Draft"},
        ],
        payment_lines=[
            line_row(1),
            line_row(2, None),
            line_row(4, payment_name="none"),
            line_row(8, "never", payment_name="D"),
            line_row(16, "never"),
            line_row(32, "7/06/2019"),
            line_row(64, "14/11/2019"),
            line_row(128, benefit_id="unknown"),
            line_row(256, benefit_id="own"),
            line_row(512, benefit_id="gap"),
            line_row(None, benefit_id="gap"),
        ],
    )
    assert_rows_equal(
        dispositions_df,
        [
            ("counted", 2, 3),
            ("no_header", 1, 4),
            ("bad_status", 1, 8),
            ("no_date", 1, 16),
            ("before_cutover", 1, 32),
            ("after_end", 1, 64),
            ("no_benefit", 1, 128),
            ("not_group", 1, 256),
            ("null_total", 2, 512),
        ],
    )


def test_rollup_exceptions(result):
    benefits = [
        benefit_row("core", "A", "Income Protection", 1),
        benefit_row("extra", "A", "Additional Income Protection", 1000),
        benefit_row("stray", "A", "Super Contribution", 1000, event_date="2/01/2019"),
        benefit_row("alone", "B", "Income Protection", 1),
        benefit_row("copied", "C", "Super Contribution", 5),
    ]
    assert_rows_equal(
        result(
            "rollup_exceptions",
            benefits=benefits,
            case_records=[{"kind": "policy", "case_number": "C"}] * 2,
        ),
        [
            ("core", False, False, True, DOLLAR_PAIR_NOTE),
            ("extra", False, True, True, SAME_AMOUNT_NOTE + DOLLAR_PAIR_NOTE),
            ("stray", True, True, False, MISALIGNED_NOTE + SAME_AMOUNT_NOTE),
            ("alone", False, False, False, ""),
            ("copied", False, True, False, SAME_AMOUNT_NOTE),
        ],
    )


def test_external_payment_differences(result):
    differences_df = result(
        "external_payment_differences",
        benefits=[
            benefit_row("sole", "A", "Life Cover", 1, external_claim="X"),
            benefit_row("core", "B", "Income Protection", 1, external_claim="Y"),
            *(
                benefit_row(benefit_id, "B", "Additional Income Protection", 1)
                for benefit_id in ("more", "less", "none")
            ),
        ],
        case_records=[{"kind": "claimant", "case_number": "B"}] * 2,
        payment_lines=[
            external_payment_row("X", 7),
            external_payment_row("Y", 99),
            sheet_payment_row("core", 10),
            sheet_payment_row("more", 3),
            sheet_payment_row("less", -2),
        ],
    )
    expected_core_rows = [
        ("DII", "lower", 4, 52, 40),
        ("DII", "higher", 4, 32, 40),
        ("DII", "same", 4, 40, 40),
    ]
    assert_rows_equal(
        differences_df, [("Death", "higher", 1, 0, 7), *expected_core_rows]
    )


def test_link_audit(result):
    links = [
        claim_link_row(1, "B1"),
        claim_link_row(1, "B1"),
        claim_link_row(1, "B2"),
        claim_link_row(2, "B1"),
        claim_link_row(1, None),
    ]
    assert_rows_equal(
        result(
            "claim_link_audit",
            claim_links=links,
            open_claims=[open_claim_row("1")],
            benefits=[benefit_row("B1", "A", "x", 1)],
        ),
        [
            ("1", "DII", "B1", 2, True, True, 2, 2),
            ("1", "DII", "B2", 1, True, False, 2, 1),
            ("2", "DII", "B1", 1, False, True, 1, 2),
            ("1", "DII", None, 1, True, False, None, None),
        ],
    )


def test_scheme_scorecard(result):
    register = [
        register_row("1", scheme_number="S"),
        register_row("2", scheme_number="S", cause=None, birth_date=None),
        register_row("3", scheme_number="S", cause="", amount_paid=None),
        register_row("4", scheme_number="S", birth_date=None),
        register_row("5"),
    ]
    assert_rows_equal(
        result("scheme_quality_scorecard", claim_register=register),
        [
            ("S", 4, 3, 0.25, 200, 5, "Missing Date of Birth"),
            (None, 1, 0, 1.0, 0, 0, None),
        ],
    )


def test_exception_changes(result):
    register = [
        register_row("1", cause=None, birth_date=None),
        register_row("2"),
        register_row("1", outcome=None),
        register_row("1", birth_date=None),
        register_row("2", cause=None),
        register_row("once", cause=None),
        *[register_row(None)] * 2,
    ]
    assert_rows_equal(
        result("exception_changes", claim_register=register),
        [("Missing Source of Claim", 1, 1, 0), ("Missing Date of Birth", 0, 0, 1)],
    )


def test_claims_experience(result):
    register = [
        register_row("1", scheme_number="S"),
        register_row("1", scheme_number="S", outcome="Decline", amount_paid=None),
        register_row("2", scheme_number="S", outcome="Ex-Gratia"),
        register_row(
            "3", scheme_number="S", outcome="Withdraw", event_date=None, amount_paid=5
        ),
    ]
    totals = (3, 1, 1, 105, 0.5)
    assert_rows_equal(
        result("scheme_claims_experience", claim_register=register),
        [
            (3, "S", "TPD", 2018, 2, 1, 1, 100, 0.5),
            (3, "S", "TPD", None, 1, 0, 0, 5, None),
            (2, "S", "TPD", None, *totals),
            (1, "S", None, None, *totals),
            (0, None, None, None, *totals),
        ],
    )


def test_paid_triangle(result):
    triangle_df = result(
        "paid_development_triangle",
        open_claims=[
            open_claim_row("1", event_date="1/03/2018"),
            open_claim_row("1", event_date="1/03/2017"),
        ],
        closed_claims=[closed("2", event_date="1/01/1900")],
        legacy_payments=[
            legacy_payment_row("1", 5, "1/04/2017"),
            *[legacy_payment_row("1", 7)] * 2,
            legacy_payment_row("1", 9, "1/04/2016"),
            legacy_payment_row("2", 1),
        ],
    )
    assert_rows_equal(
        triangle_df,
        [("DII", 2017, 0, 5, 5), ("DII", 2017, 1, 0, 5), ("DII", 2017, 2, 14, 19)],
    )


def test_half_year_movements(result):
    register = [
        register_row(
            "1",
            notified_date=date(2013, 1, 1),
            decision_date=date(2018, 7, 1),
            outcome="Withdraw",
        ),
        register_row(
            "2",
            notified_date=date(2018, 12, 31),
            decision_date=date(2018, 1, 1),
            outcome="Decline",
        ),
        register_row(
            "3", notified_date=date(2019, 6, 30), decision_date=date(2019, 7, 1)
        ),
        register_row("4", notified_date=date(2019, 1, 1), decision_date=None),
        register_row("5", notified_date=None),
    ]
    no_movement_rows = [
        ("TPD", date(2014 + half // 2, 1 + half % 2 * 6, 1), 1, 0, 0, 0, 0, 1)
        for half in range(9)
    ]
    assert_rows_equal(
        result("half_year_claim_movements", claim_register=register),
        [
            *no_movement_rows,
            ("TPD", date(2018, 7, 1), 1, 1, 0, 1, 1, 0),
            ("TPD", date(2019, 1, 1), 0, 2, 0, 0, 0, 2),
            ("TPD", date(2019, 7, 1), 2, 0, 1, 0, 0, 1),
        ],
    )


ROLLUP_BENEFITS = [
    benefit_row("core", "A", "Income Protection", 1, policy_number="P"),
    benefit_row(
        "extra",
        "A",
        "Additional Income Protection",
        1000,
        policy_number="P",
        sum_insured=50,
    ),
    benefit_row("pension", "A", "Super Contribution", 100, sum_insured=6),
    benefit_row("pension 2", "A", "Super Contribution", 20),
]
ROLLUP_PAYMENTS = [
    sheet_payment_row("core", 1),
    sheet_payment_row("extra", 2),
    sheet_payment_row("pension", 4),
    sheet_payment_row("pension 2", 8),
]


def test_claims_review(result):
    assert_rows_equal(
        result(
            "claims_review_job", benefits=ROLLUP_BENEFITS, payment_lines=ROLLUP_PAYMENTS
        ),
        [
            (
                "core",
                "extra",
                "A",
                "Admit",
                True,
                DOLLAR_PAIR_NOTE,
                1,
                100,
                1000,
                1101,
                None,
                6,
                50,
                56,
                1,
                4,
                2,
                7,
            )
        ],
    )


def test_benefit_lineage(result):
    other_benefits = [
        benefit_row("NA", "B", "x", 1),
        benefit_row("late", "C", "x", 1, notified_date="14/11/2019"),
        benefit_row("new", "D", "x", 1),
        benefit_row("own", "E", "x", 1, business_type="Retail"),
    ]
    lineage_df = result(
        "benefit_lineage_job",
        benefits=[*ROLLUP_BENEFITS, *other_benefits],
        payment_lines=ROLLUP_PAYMENTS,
        case_records=[{"kind": "claimant", "case_number": "A"}] * 2,
        open_claims=[open_claim_row(member) for member in "123"],
        claim_returns=[claim_return_row("1", "database")] * 3,
        claim_links=[claim_link_row(1, "core")],
    )
    assert_rows_equal(
        lineage_df.drop("case_number"),
        [
            ("core", "merged", 1, 4, 12),
            ("extra", "folded", 2, 4, 12),
            ("pension", "folded", 4, 4, 12),
            ("pension 2", "lost_in_rollup", 8, 0, 0),
            ("NA", "id_lost", 0, 1, 2),
            ("late", "out_of_scope", 0, 0, 0),
            ("new", "current_only", 0, 1, 1),
            ("own", "not_group", None, 0, 0),
        ],
    )


def test_restatement(result):
    restated_df = result(
        "restatement_job",
        closed_claims=[
            closed(member, decision=decision, scheme_number="S", amount_paid=5)
            for member, decision in zip("1234", ["Yes", "Yes", "Test", "Maybe"])
        ],
        benefits=[
            benefit_row(
                "B1", "A", "x", 1, external_claim="X", decision_date="1/10/2019"
            )
        ],
        payment_lines=[sheet_payment_row("B1 ", 10), external_payment_row("X", 100)],
        claim_links=[claim_link_row(1, "B1")],
    )
    assert_rows_equal(
        restated_df.drop("claim_type"),
        [
            ("1", "B1", 1, 1, 5, 115, "amount_paid,decision_date,outcome"),
            ("2", None, 1, 1, 5, 5, ""),
            ("3", None, 1, 0, 5, 0, None),
            ("4", None, 0, 1, 0, 5, None),
        ],
    )


@pytest.mark.parametrize(
    "event_dates", [EVENT_DATE_COUNT_THRESHOLD, EVENT_DATE_COUNT_THRESHOLD + 1]
)
def test_case_matches_are_consistent_across_event_date_threshold(result, event_dates):
    def claim_row(member, first_name, birth_date="1/01/1970", event_date="1/01/2019"):
        return open_claim_row(
            member,
            first_name=first_name,
            last_name="Lee",
            birth_date=birth_date,
            event_date=event_date,
        )

    matches_df = result(
        "unlinked_claim_matches",
        open_claims=[
            claim_row("same", "Ann"),
            claim_row("near", "Anna", event_date=f"{event_dates}/01/2019"),
            claim_row("other name", "Annette"),
            claim_row("other birth", "Ann", birth_date="2/01/1970"),
            claim_row("other event", "Ann", event_date=f"{event_dates + 1}/01/2019"),
        ],
        benefits=[
            benefit_row(f"B{day}", "A", "x", 1, event_date=f"{day + 1}/01/2019")
            for day in range(event_dates)
        ],
        case_records=[
            {
                "kind": "claimant",
                "case_number": "A",
                "first_name": "Ann",
                "last_name": "Lee",
                "birth_date": "1/01/1970",
            }
        ],
    )
    assert_rows_equal(
        matches_df.select("member_number", "case_number", "distance"),
        [("same", "A", 0), ("near", "A", 1)],
    )


@pytest.mark.parametrize("order", [1, -1])
def test_link_proposals_use_every_claimant_and_policy_row(result, order):
    records = [
        *(
            {
                "kind": "claimant",
                "case_number": "A",
                "first_name": name,
                "last_name": "Lee",
            }
            for name in ("Ann", "Bo")
        ),
        *(
            {"kind": "policy", "case_number": "A", "legacy_claim_number": number}
            for number in "19"
        ),
    ]
    proposals_df = result(
        "link_scoring_model",
        open_claims=[
            open_claim_row("1", first_name="Ann", last_name="Lee"),
            open_claim_row("2", first_name="Bo", last_name="Lee"),
        ],
        benefits=[benefit_row("B1", "A", "x", 1)],
        case_records=records[::order],
    )
    assert_rows_equal(
        proposals_df.select("member_number", "agrees_on"),
        [("1", "claim_number,name"), ("2", "name")],
    )
