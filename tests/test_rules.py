"""Tests for each quality rule, applying one change at a time to a valid synthetic claim."""

from datetime import date
from decimal import Decimal

import pytest

from claimloom.operators.columns import extend
from claimloom.plans.quality.checking import add_exception_columns
from claimloom.plans.quality.rules import ALL_RULES, TENDER_ONLY, Rule
from claimloom.sources.tables import InputError
from tests.helpers import make_extract_df

INCOME_CLAIM = {
    "member_number": "1",
    "gender": "Female",
    "birth_date": date(1960, 1, 1),
    "claim_type": "DII",
    "joined_date": date(1980, 1, 1),
    "event_date": date(2017, 1, 1),
    "notified_date": date(2017, 2, 1),
    "decision_date": date(2017, 3, 1),
    "first_paid": date(2017, 2, 1),
    "last_paid": date(2017, 3, 1),
    "waiting_period": 1,
    "waiting_units": "Month",
    "benefit_period": "2",
    "benefit_amount": 100,
    "amount_paid": 100,
    "outcome": "Admit",
    "cause": "Fracture",
}
LUMP_SUM_OVERRIDES = {"claim_type": "TPD"}

# Each case is (field overrides, rules expected on both exception lists, rules expected on the tender list only).
CASES = [
    ({}, [], []),
    ({"member_number": None}, [1], []),
    ({"member_number": None, "benefit_id": ""}, [], []),
    ({"waiting_units": None}, [2], []),
    ({**LUMP_SUM_OVERRIDES, "waiting_period": None, "benefit_period": None}, [], []),
    ({"claim_type": ""}, [3], []),
    ({"benefit_period": None}, [4], []),
    ({**LUMP_SUM_OVERRIDES, "benefit_period": ""}, [4], []),
    ({"gender": "", "joined_date": None}, [], [5, 8]),
    (
        {"birth_date": None, "event_date": None, "notified_date": None, "cause": None},
        [6, 11, 12, 19],
        [],
    ),
    ({"outcome": "Pending", "amount_paid": 0}, [13], []),
    ({"outcome": None}, [13, 18], []),
    ({"decision_date": None}, [14], []),
    ({"decision_date": None, "outcome": "Needs Investigation"}, [17], []),
    ({"first_paid": None, "last_paid": None}, [15, 16], []),
    ({"outcome": "0"}, [18], []),
    ({"amount_paid": None}, [], [20]),
    ({**LUMP_SUM_OVERRIDES, "amount_paid": None, "outcome": "Ex-Gratia"}, [20], []),
    ({"outcome": "Withdraw", "amount_paid": -1}, [21], []),
    ({**LUMP_SUM_OVERRIDES, "amount_paid": 101}, [], [22]),
    ({**LUMP_SUM_OVERRIDES, "amount_paid": Decimal("101.01")}, [22], []),
    ({**LUMP_SUM_OVERRIDES, "amount_paid": 99}, [], [23]),
    ({**LUMP_SUM_OVERRIDES, "amount_paid": Decimal("98.99")}, [23], []),
    ({"benefit_amount": None}, [24], []),
    ({"joined_date": date(2017, 1, 2)}, [25], []),
    ({"notified_date": date(2016, 12, 31)}, [], [26]),
    ({"decision_date": date(2017, 1, 31)}, [27], []),
    ({"first_paid": date(2016, 12, 31)}, [28], []),
    ({"amount_paid": 2640}, [], []),
    ({"amount_paid": Decimal("2640.01")}, [29], []),
    ({"benefit_period": "to age 58", "amount_paid": 1211}, [29], []),
    ({"benefit_amount": 0}, [29], []),
    ({"benefit_amount": 0, "event_date": date(2017, 1, 31)}, [], []),
    (
        {"event_date": date(1989, 12, 31), "notified_date": date(1989, 12, 31)},
        [30, 31],
        [],
    ),
]


def format_messages(rule_numbers):
    messages = {rule.number: rule.message for rule in ALL_RULES}
    return "".join(f"{messages[number]} - " for number in sorted(rule_numbers))


@pytest.fixture(scope="module")
def checked(spark):
    claims_df = make_extract_df(
        spark,
        "claim_register",
        *({**INCOME_CLAIM, **overrides} for overrides, _, _ in CASES),
    )
    return add_exception_columns(claims_df).orderBy("row_no").collect()


@pytest.mark.parametrize("case", range(len(CASES)))
def test_claim_triggers_only_expected_rules(checked, case):
    _, shared_rules, tender_only_rules = CASES[case]
    assert checked[case].claims_exceptions == format_messages(shared_rules)
    assert checked[case].tender_exceptions == format_messages(
        [*shared_rules, *tender_only_rules, 7, 9, 10]
    )


def test_tender_list_has_31_rules_and_claims_list_has_25():
    assert sorted(rule.number for rule in ALL_RULES) == list(range(1, 32))
    assert sum(rule.in_claims_list != TENDER_ONLY for rule in ALL_RULES) == 25


def test_tender_rules_pass_when_tender_columns_are_present(spark):
    claim_df = make_extract_df(spark, "claim_register", INCOME_CLAIM)
    complete_df = extend(
        claim_df, state_of_residence="'VIC'", member_category="'Staff'", salary="80000"
    )
    assert add_exception_columns(complete_df).first().tender_exceptions == ""


def test_rollup_notes_precede_custom_rule_messages(spark):
    claim_df = make_extract_df(
        spark, "claim_register", {**INCOME_CLAIM, "rollup_notes": "Note - "}
    )
    rules = [
        Rule(2, "Small", "benefit_amount < 500"),
        Rule(1, "Bones", "cause = 'Fracture'"),
    ]
    assert (
        add_exception_columns(claim_df, rules).first().claims_exceptions
        == "Note - Bones - Small - "
    )


def test_schema_error_reports_missing_columns_and_type_mismatches(spark):
    claim_df = extend(
        make_extract_df(spark, "claim_register", INCOME_CLAIM).drop("cause"),
        event_date="string(event_date)",
    )
    with pytest.raises(
        InputError, match="event_date is string, not date; column cause is missing"
    ):
        add_exception_columns(claim_df)
