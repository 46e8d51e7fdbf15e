"""Derive the claim type and as-at outcome of Group business benefits."""

from pyspark.sql import DataFrame

from claimloom.functions.dates import parse_day_first_columns
from claimloom.functions.logic import case_when, literal, null_safe_isin, recode
from claimloom.functions.numbers import sum_amounts
from claimloom.functions.text import contains_any, contains_any_ignore_case
from claimloom.operators.columns import aggregate, extend
from claimloom.operators.groups import with_group_aggregates
from claimloom.operators.joins import null_safe_join
from claimloom.operators.ordering import concat_ordered, collect_ordered_chunks
from claimloom.options import DEFAULT_RULES, RuleSettings
from claimloom.plans.vocabulary import INCOME, NEEDS_INVESTIGATION, UNDER_ASSESSMENT

IS_GROUP = "business_type = 'Group'"

# Maps case-insensitive phrases in a benefit name to claim types. The first match takes precedence.
CLAIM_TYPE_KEYWORDS = {
    "Income Protection": INCOME,
    "Business Expense": "Business Expense",
    "Terminal Illness": "Death",
    "Critical Illness": "Critical Illness",
    "Total and Permanent Disability": "TPD",
    "Involuntary Unemployment": "Involuntary Unemployment",
    "Disablement": "TPD",
    "Death Benefit": "Death",
    "Life Cover": "Death",
    "Death - Group": "Death",
    "Accidental Death": "Accidental Death",
    "Accidental Injury": "Accidental Injury",
    "Premium Waiver": "Premium Waiver",
    "Super Contribution": "Super Contribution",
    "Hospital": "Hospital Benefit",
}

# Case-sensitive keywords in a benefit name that identify top-up cover and pension contributions.
ADDITIONAL = "Additional"
CONTRIBUTION = "Super Contribution"

# The outcome of a decided benefit by its status or, once it is closed, by its closed category.
STATUS_OUTCOMES = {"Approved": "Admit", "Denied": "Decline"}
CLOSED_OUTCOMES = {"None": "Withdraw", "Approved": "Admit", "Denied": "Decline"}

# This many case numbers concatenate to a string of about 1 MB.
CASES_PER_CHUNK = 100_000

_COVER_KEY = ["policy_number", "claim_type"]


def clean_group_benefits(benefits: DataFrame) -> DataFrame:
    """Filter to Group business benefits, parse their dates, and add ``claim_type`` and benefit role flags.

    The claim type defaults to the benefit name if no keyword matches. A missing benefit amount becomes 0.
    """
    type_branches = [
        (contains_any_ignore_case("benefit_name", phrase), claim_type)
        for phrase, claim_type in CLAIM_TYPE_KEYWORDS.items()
    ]
    return extend(
        benefits.filter(IS_GROUP),
        claim_type=case_when(type_branches, otherwise="benefit_name"),
        additional=contains_any("benefit_name", ADDITIONAL),
        contribution=contains_any("benefit_name", CONTRIBUTION),
        benefit_amount=sum_amounts("benefit_amount"),
        open_status="if(status != 'Closed', 'Open', status)",
        **parse_day_first_columns(
            "event_date",
            "notified_date",
            "decision_date",
            "closed_date",
            "benefit_end_date",
        ),
    )


def with_outcome_as_at(
    benefits: DataFrame, as_at_date: str, rules: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Roll back decisions made after ``as_at_date``, an SQL expression, and add each benefit's ``outcome``."""
    is_after_cutoff = f"decision_date > {as_at_date}"
    rollback_values = {
        "status": "'Pending'",
        "closed_reason": "NULL",
        "closed_category": "NULL",
        "decision_date": "NULL",
    }
    restated = extend(
        benefits,
        **{
            name: f"if({is_after_cutoff}, {value}, {name})"
            for name, value in rollback_values.items()
        },
    )
    closed_outcome = recode("closed_category", CLOSED_OUTCOMES)
    undecided = [(null_safe_isin("status", rules.undecided_statuses), UNDER_ASSESSMENT)]
    open_outcome = recode(
        "status",
        STATUS_OUTCOMES,
        otherwise=case_when(undecided, literal(NEEDS_INVESTIGATION)),
    )
    return extend(
        restated, outcome=f"if(status = 'Closed', {closed_outcome}, {open_outcome})"
    )


def reportable(benefits: DataFrame, as_at_date: str) -> DataFrame:
    """Filter to benefits of complete claim cases notified on or before ``as_at_date``, an SQL expression."""
    return benefits.filter(
        f"case_type = 'Claim' AND case_status != 'Incomplete' AND notified_date <= {as_at_date}"
    )


def find_possible_duplicates(benefits: DataFrame) -> DataFrame:
    """Find policies with multiple benefits of the same claim type, listing their cases in source row order."""
    counts = aggregate(
        benefits,
        _COVER_KEY,
        benefit_count="count(*)",
        case_count="count(DISTINCT case_number)",
    )
    duplicate_keys = counts.filter("benefit_count > 1")
    duplicates = null_safe_join(
        benefits.selectExpr(*_COVER_KEY, "row_no", "case_number"),
        duplicate_keys,
        _COVER_KEY,
        "inner",
    )
    return concat_ordered(
        duplicates, duplicate_keys.columns, "case_number", "row_no", "case_numbers"
    )


def possible_duplicates_in_pieces(
    benefits: DataFrame, cases_per_chunk: int = CASES_PER_CHUNK
) -> DataFrame:
    """Find possible duplicates in groups of any size, splitting long case lists into chunks numbered by ``piece``."""
    chunks = collect_ordered_chunks(
        benefits, _COVER_KEY, "case_number", "row_no", cases_per_chunk
    ).filter("values > 1")
    counts = "values AS benefit_count", "distinct_values AS case_count"
    return chunks.selectExpr(
        *_COVER_KEY, *counts, "array_join(listed, ',') AS case_numbers", "piece"
    )


def flag_possible_duplicates(benefits: DataFrame) -> DataFrame:
    """Flag each benefit that ``find_possible_duplicates`` would report. Scales to groups of any size."""
    projected = benefits.selectExpr("row_no", "benefit_id", "case_number", *_COVER_KEY)
    aggregations = {
        "benefit_count": "count(*)",
        "first_benefit_id": "min_by(benefit_id, row_no)",
    }
    flagged = extend(
        with_group_aggregates(projected, _COVER_KEY, {(): aggregations}, benefits),
        possible_duplicate="benefit_count > 1",
    )
    return flagged.drop("row_no")
