"""Data quality rule definitions.

The tender list uses all 31 rules and shows whether the data is ready to be sent out for pricing. The
claims list, which claims staff act on, uses 25 of them, three with a narrower condition.
"""

from dataclasses import dataclass

from claimloom.functions.logic import literal, null_safe_isin
from claimloom.functions.text import (
    contains_any,
    is_null_or_empty,
    contains_any_ignore_case,
)
from claimloom.options import DEFAULT_RULES, RuleSettings
from claimloom.plans.vocabulary import INCOME, NEEDS_INVESTIGATION


@dataclass(frozen=True)
class Rule:
    """A row-level data quality check on a claim.

    Attributes:
        number: the rule's sort order in the exception lists.
        message: text added to the claim's exception list when the rule is violated.
        condition: SQL predicate that is true for a violation; null is not a violation.
        in_claims_list: SQL predicate that is true if the violation also belongs on the claims list.
    """

    number: int
    message: str
    condition: str
    in_claims_list: str = "true"


TENDER_ONLY = "false"

IS_INCOME = f"claim_type = {literal(INCOME)}"
_IS_LUMP_SUM = f"claim_type != {literal(INCOME)}"
# The sum insured may be stored as a double, so cast it to decimal to compare with payments to the cent.
_OVERPAID_AMOUNT = "(amount_paid - try_cast(benefit_amount AS decimal(20,2)))"

MISSING_VALUE_RULES = (
    Rule(1, "Missing Claim Number", "coalesce(benefit_id, member_number) IS NULL"),
    Rule(
        2,
        "Missing Waiting Period information",
        f"{IS_INCOME} AND (waiting_period IS NULL OR waiting_units IS NULL)",
    ),
    Rule(3, "Missing Claim Type", is_null_or_empty("claim_type")),
    Rule(4, "Missing Benefit Period", f"coalesce(benefit_period = '', {IS_INCOME})"),
    Rule(5, "Missing Gender", is_null_or_empty("gender"), TENDER_ONLY),
    Rule(6, "Missing Date of Birth", "birth_date IS NULL"),
    Rule(
        7,
        "Missing State Of Residence",
        is_null_or_empty("state_of_residence"),
        TENDER_ONLY,
    ),
    Rule(8, "Missing Date Joined Fund", "joined_date IS NULL", TENDER_ONLY),
    Rule(
        9, "Missing Member Category", is_null_or_empty("member_category"), TENDER_ONLY
    ),
    Rule(10, "Missing Salary at Date of Claim", "salary IS NULL", TENDER_ONLY),
    Rule(11, "Missing Date Incurred", "event_date IS NULL"),
    Rule(12, "Missing Date Notified", "notified_date IS NULL"),
    Rule(19, "Missing Source of Claim", is_null_or_empty("cause")),
)


def outcome_rules(settings: RuleSettings = DEFAULT_RULES) -> tuple[Rule, ...]:
    """Return the rules that validate an outcome against its decision date and sum insured."""
    is_undetermined = null_safe_isin("outcome", settings.undetermined_outcomes)
    return (
        Rule(
            13,
            "Decision Date without Outcome",
            f"decision_date IS NOT NULL AND (outcome IS NULL OR {is_undetermined})",
        ),
        Rule(
            14,
            "Outcome without Decision Date",
            f"decision_date IS NULL AND outcome != {literal(NEEDS_INVESTIGATION)} AND NOT {is_undetermined}",
        ),
        Rule(
            17,
            "Claim Outcome Requires Investigation",
            contains_any(
                "outcome", "Contradictory Outcome", "CHECK RULE", NEEDS_INVESTIGATION
            ),
        ),
        Rule(18, "No claim Outcome", "coalesce(outcome, '0') = '0'"),
        Rule(
            24,
            "Missing Sum Insured",
            f"coalesce(benefit_amount < 0, true) AND NOT {is_undetermined}",
        ),
    )


def payment_rules(settings: RuleSettings = DEFAULT_RULES) -> tuple[Rule, ...]:
    """Return the rules that validate payments against the outcome and sum insured."""
    is_paying = null_safe_isin("outcome", settings.paying_outcomes)
    non_paying_outcomes = [
        *settings.decline_outcomes,
        *settings.withdraw_outcomes,
        *settings.undetermined_outcomes,
    ]
    return (
        Rule(
            15,
            "Missing Payment Start Date",
            f"{IS_INCOME} AND amount_paid > 0 AND first_paid IS NULL",
        ),
        Rule(
            16,
            "Missing Payment End Date",
            f"{IS_INCOME} AND amount_paid > 0 AND last_paid IS NULL",
        ),
        Rule(
            20, "Admit no Payment", f"{is_paying} AND amount_paid IS NULL", _IS_LUMP_SUM
        ),
        Rule(
            21,
            "Non-Admit with Payment",
            f"{null_safe_isin('outcome', non_paying_outcomes)} AND amount_paid != 0",
        ),
        Rule(
            22,
            "Amount Paid over SI",
            f"{_IS_LUMP_SUM} AND amount_paid != 0 AND {_OVERPAID_AMOUNT} > 0",
            f"{_OVERPAID_AMOUNT} > 1",
        ),
        Rule(
            23,
            "Amount Paid under SI",
            f"{_IS_LUMP_SUM} AND amount_paid != 0 AND {_OVERPAID_AMOUNT} < 0",
            f"{_OVERPAID_AMOUNT} < -1",
        ),
    )


def date_rules(settings: RuleSettings = DEFAULT_RULES) -> tuple[Rule, ...]:
    """Return the rules that validate date order and plausibility."""
    earliest_date = literal(settings.earliest_date)
    return (
        Rule(
            25,
            "Date Joined Fund after Date of Event",
            f"joined_date > event_date AND {contains_any_ignore_case('outcome', 'admit', 'investigation', 'contradictory', 'check')}",
        ),
        Rule(
            26,
            "Date Notified prior to Date Incurred",
            "notified_date < event_date",
            TENDER_ONLY,
        ),
        Rule(
            27, "Decision Date prior to Date Notified", "decision_date < notified_date"
        ),
        Rule(
            28, "Payment Start Date prior to Date Incurred", "first_paid < event_date"
        ),
        Rule(30, "Incorrect Date Incurred", f"event_date < {earliest_date}"),
        Rule(31, "Incorrect Date Notified", f"notified_date < {earliest_date}"),
    )


OVERRUN_RULE = Rule(
    29,
    "Duration implied by Payment/SI longer Benefit Period over 10%",
    f"{IS_INCOME} AND overrun",
)


def all_rules(settings: RuleSettings = DEFAULT_RULES) -> tuple[Rule, ...]:
    """Return all rules, configured with the outcomes and earliest date from ``settings``."""
    return (
        *MISSING_VALUE_RULES,
        *outcome_rules(settings),
        *payment_rules(settings),
        *date_rules(settings),
        OVERRUN_RULE,
    )


ALL_RULES = all_rules()
