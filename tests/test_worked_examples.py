"""Tests for the claims logic against hand-calculated results. All personal data is synthetic."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from claimloom.catalog import QUERIES
from claimloom.options import StageOptions
from claimloom.periods import DEFAULT_DATES
from claimloom.plans.current.payments import find_paid_descoped_benefits
from claimloom.plans.current.system import CurrentSystem
from claimloom.plans.legacy.system import LegacySystem
from claimloom.sources.extracts import Extracts
from tests.helpers import assert_rows_equal, write_extracts


def open_claim_row(member, **overrides):
    return {
        "layout": "current",
        "member_number": member,
        "claim_type": "Income",
        "run_date": "8/06/2019",
        **overrides,
    }


def closed(member, **overrides):
    return {
        "member_number": member,
        "claim_type": "Income",
        "finalised_date": "6/06/2019",
        "decision": "Yes",
        **overrides,
    }


def legacy_payment_row(member, amount, processed_date="1/05/2019"):
    return {
        "member_number": member,
        "payment_type": "Income",
        "gross_amount": amount,
        "processed_date": processed_date,
    }


def benefit_row(benefit_id, case, name, amount, **overrides):
    return {
        "benefit_id": benefit_id,
        "case_number": case,
        "benefit_name": name,
        "benefit_amount": amount,
        "business_type": "Group",
        "category": "Group GSC",
        "status": "Approved",
        "case_type": "Claim",
        "case_status": "Open",
        "event_date": "1/01/2019",
        "notified_date": "1/02/2019",
        "decision_date": "1/07/2019",
        **overrides,
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("examples"),
        lookup_sheets=[
            {"sheet": "claim_type", "raw_type": "Income", "claim_type": "DII"},
            {"sheet": "outcome", "claim_type": "DII", "outcome": "Open"},
            {
                "sheet": "outcome",
                "claim_type": "DII",
                "decision": "Yes",
                "outcome": "Admitted",
            },
            {
                "sheet": "outcome",
                "claim_type": "DII",
                "decision": "Test",
                "outcome": "Exclude",
            },
        ],
        open_claims=[
            open_claim_row(
                "1",
                first_name="ÉVA",
                income_sum=900,
                gender="Female",
                event_date="2/01/2019",
            ),
            open_claim_row("2", first_name="Do Not", last_name="Real"),
            {
                "layout": "old",
                "member_number": "1",
                "claim_type": "DII",
                "waiting_period": 30,
            },
            {
                "layout": "old",
                "member_number": "3",
                "claim_type": "DII",
                "income_sum": 2400,
            },
        ],
        closed_claims=[
            closed("1", insured_amount=12000, amount_paid=50, gender="Male"),
            closed("4"),
            closed("4"),
            closed("5", closed_reason="Set up in error"),
            closed("6", decision="Test"),
            closed("7", decision="Unheard of"),
        ],
        legacy_payments=[
            legacy_payment_row("001", 40),
            legacy_payment_row("1.0", 30),
            legacy_payment_row("1", 999, "7/06/2019"),
            legacy_payment_row("3", 5),
            legacy_payment_row("3", None),
        ],
        claim_returns=[
            {
                "source": "database",
                "member_number": "3",
                "claim_type": "DII",
                "status": "Settled",
                "amount_paid": 9,
            },
            {
                "source": "regulator2",
                "member_number": "3",
                "claim_type": "DII-Own",
                "status": "Undetermined",
            },
        ],
        benefits=[
            benefit_row("core", "A", "Income Protection", 1),
            benefit_row("extra", "A", "Additional Income Protection", 1000),
            benefit_row("pension", "A", "Super Contribution", 100),
            benefit_row("pension 2", "A", "Super Contribution", 20),
            benefit_row("extra pension", "A", "Additional Super Contribution", 5),
            benefit_row(
                "late",
                "B",
                "Accidental Death Benefit",
                7,
                decision_date="14/11/2019",
                external_claim="X",
            ),
        ],
        payment_headers=[{"payment_name": "P", "status": "Released"}],
        payment_lines=[
            {
                "source": "system",
                "payment_name": "P",
                "benefit_id": "core",
                "amount": 300,
            },
            {
                "source": "system",
                "payment_name": "P",
                "benefit_id": "core",
                "amount": 1,
                "processed_date": "soon",
            },
            {"source": "sheet", "benefit_id": "pension", "amount": 4},
            {"source": "sheet", "benefit_id": "core\t", "amount": 2},
            {
                "source": "external",
                "external_claim": "X",
                "status": "PAID",
                "amount": 6,
                "tax": 1,
                "processed_date": "30/09/2019",
            },
        ],
        claim_links=[
            {"legacy_key": "1,SC/IP", "benefit_id": "old id", "new_benefit_id": "core"}
        ],
    )


def test_legacy_fields_follow_source_precedence(spark, folder):
    claims_df = LegacySystem(Extracts(spark, folder)).claims()
    columns = [
        "name",
        "gender",
        "sum_insured",
        "waiting_period",
        "amount_paid",
        "status",
        "outcome",
    ]
    assert_rows_equal(
        claims_df.select("member_number", *columns),
        [
            ("1", "éva, NA", "Female", 1000.0, 30, 70, "Open", "Admitted"),
            ("3", None, None, 200.0, None, None, "Closed", "Decline"),
            ("6", None, None, None, None, None, "Closed", "Exclude"),
        ],
    )


def test_exclusion_filter_retains_unmapped_claims(spark, folder):
    claims_df = QUERIES["reportable_legacy_claims"](spark, folder)
    assert_rows_equal(
        claims_df.select("member_number", "outcome"),
        [("1", "Admitted"), ("3", "Open"), ("7", None)],
    )


def test_extending_legacy_end_date_includes_later_payments(spark, folder):
    legacy = LegacySystem(
        Extracts(spark, folder), replace(DEFAULT_DATES, legacy_end=date(2019, 6, 8))
    )
    assert_rows_equal(
        legacy.payments().select("member_number", "amount_paid"),
        [("1", 1069), ("3", None)],
    )


def test_rollup_keeps_only_first_core_contribution(spark, folder):
    assert_rows_equal(
        QUERIES["rollup_money_reconciliation"](spark, folder),
        [("A", 5, 1, 304, 304, 1126, 1101)],
    )


def test_lossless_rollup_preserves_all_amounts(spark, folder):
    assert_rows_equal(
        QUERIES["lossless_rollup"](spark, folder),
        [("core", "A", 5, 1126, 0, 304), ("late", "B", 1, 7, 0, 0)],
    )


@pytest.mark.parametrize(("strip", "total"), [(False, 300), (True, 302)])
def test_ids_with_whitespace_match_only_when_stripping_is_enabled(
    spark, folder, strip, total
):
    benefits_df = CurrentSystem(
        Extracts(spark, folder), options=StageOptions(strip_sheet_ids=strip)
    ).paid_benefits()
    assert benefits_df.filter("benefit_id = 'core'").first().amount_paid == Decimal(
        total
    )


def test_additional_statuses_can_be_descoped(spark, folder):
    benefits_df = CurrentSystem(Extracts(spark, folder)).paid_benefits()
    assert_rows_equal(find_paid_descoped_benefits(benefits_df), [])
    assert_rows_equal(
        find_paid_descoped_benefits(benefits_df, ["Approved"]).select("benefit_id"),
        [("core",), ("pension",)],
    )


def test_external_payments_replace_system_payments(spark, folder):
    claims_df = QUERIES["current_claims_external_job"](spark, folder)
    assert_rows_equal(
        claims_df.select("benefit_id", "amount_paid"), [("core", 0), ("late", 7)]
    )


def test_merging_systems_sums_payments_and_standardizes_labels(spark, folder):
    merged_df = QUERIES["bind_claims_job"](spark, folder)
    columns = ["claim_type", "event_date", "benefit_amount", "amount_paid", "outcome"]
    assert_rows_equal(
        merged_df.select("member_number", "benefit_id", *columns),
        [
            ("1", "core", "DII", date(2019, 1, 1), 1101.0, 374, "Admit"),
            ("3", None, "DII", None, 200.0, 0, "Decline"),
            ("6", None, "DII", None, None, 0, "Exclude"),
            (
                None,
                "late",
                "Death with TI",
                date(2019, 1, 1),
                7.0,
                0,
                "Under Assessment",
            ),
        ],
    )
