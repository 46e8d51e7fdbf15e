"""Clean the four legacy extracts: open claims, historical open claims, closed claims and the payment ledger."""

from datetime import timedelta

from pyspark.sql import DataFrame

from claimloom.functions.dates import day_first, parse_day_first_columns, iso_date
from claimloom.functions.logic import literal, null_safe_isin
from claimloom.functions.numbers import money, aggregate_or_null, whole_number_text
from claimloom.operators.columns import (
    aggregate,
    extend,
    with_column_no_pushdown,
    project,
)
from claimloom.operators.picking import first_per_key, drop_repeated_keys
from claimloom.options import DEFAULT_RULES, RuleSettings
from claimloom.periods import ReportingDates
from claimloom.plans.lookups import with_standard_type
from claimloom.plans.vocabulary import CLAIM_KEY, INCOME

# Sum insured expression by claim type. Historical reports have annual income amounts and no TPD amount.
SUM_INSURED = {
    INCOME: "income_sum",
    "Death with TI": "death_sum",
    "TI": "death_sum",
    "TPD": "tpd_sum",
    "Trauma": "trauma_sum",
}
OLD_SUM_INSURED = {**SUM_INSURED, INCOME: "double(income_sum) / 12", "TPD": "0"}

OLD_COLUMNS = (
    *CLAIM_KEY,
    "scheme_number",
    "scheme_name",
    "first_name",
    "last_name",
    "birth_date",
    "gender",
    "joined_date",
    "occupation_class",
    "hazardous",
    "event_date",
    "waiting_period",
    "benefit_period",
    "benefit_end_date",
    "expected_closure_date",
    "sum_insured",
    "cause",
    "notified_date",
    "indexation",
    "reopened",
)
OPEN_COLUMNS = (*OLD_COLUMNS, "run_date")
CLOSED_COLUMNS = (
    *CLAIM_KEY,
    "scheme_number",
    "scheme_name",
    "customer_name",
    "gender",
    "birth_date",
    "event_date",
    "notified_date",
    "decision_date",
    "finalised_date",
    "sum_insured",
    "amount_paid",
    "cause",
    "closed_reason",
    "decision",
)

_CLAIM_DATES = ("birth_date", "event_date", "notified_date")
_COVER_DATES = ("joined_date", "benefit_end_date", "expected_closure_date")


def _sum_insured(amount_by_type: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN {literal(claim_type)} THEN double({amount})"
        for claim_type, amount in amount_by_type.items()
    )
    return f"CASE claim_type {branches} ELSE 0D END"


def clean_open(
    open_claims: DataFrame,
    lookups: DataFrame,
    dates: ReportingDates,
    rules: RuleSettings = DEFAULT_RULES,
) -> DataFrame:
    """Clean the latest open-claims report, dropping placeholder names and keeping duplicate claims.

    The report runs overnight, so a run dated the day after the legacy period is included.
    """
    normalised_df = extend(
        open_claims.filter("layout = 'current'"),
        first_name="lower(first_name)",
        last_name="lower(last_name)",
    )
    placeholder_names = [name.lower() for name in rules.placeholder_names]
    is_placeholder = " OR ".join(
        null_safe_isin(column, placeholder_names)
        for column in ("first_name", "last_name")
    )
    valid_df = with_column_no_pushdown(
        normalised_df.filter(f"NOT ({is_placeholder})"),
        "run_date",
        day_first("run_date"),
    )
    max_run_date = dates.legacy_end + timedelta(days=1)
    in_period_df = valid_df.filter(
        f"run_date BETWEEN {literal(dates.legacy_start)} AND {literal(max_run_date)}"
    )
    return project(
        with_standard_type(in_period_df, lookups),
        OPEN_COLUMNS,
        sum_insured=_sum_insured(SUM_INSURED),
        **parse_day_first_columns(*_CLAIM_DATES, *_COVER_DATES),
    )


def clean_old(open_claims: DataFrame) -> DataFrame:
    """Return the first record per claim from the historical open-claims reports, which already use standard types."""
    return project(
        first_per_key(open_claims.filter("layout = 'old'"), CLAIM_KEY, "row_no"),
        OLD_COLUMNS,
        sum_insured=_sum_insured(OLD_SUM_INSURED),
        **{column: iso_date(column) for column in _CLAIM_DATES},
        **parse_day_first_columns(*_COVER_DATES),
    )


def filter_finalised_claims(
    closed_claims: DataFrame, lookups: DataFrame, dates: ReportingDates
) -> DataFrame:
    """Return closed claims finalised within the legacy period, with standard types. Duplicates are kept."""
    parsed_df = with_column_no_pushdown(
        closed_claims, "finalised_date", day_first("finalised_date")
    )
    return with_standard_type(
        parsed_df.filter(f"finalised_date < {literal(dates.legacy_end)}"), lookups
    )


def clean_closed(finalised_claims: DataFrame) -> DataFrame:
    """Keep claims that appear exactly once in ``filter_finalised_claims`` and convert income amounts to monthly.

    There is no way to tell which duplicate is correct, so all rows with a duplicate key are dropped.
    """
    return project(
        drop_repeated_keys(finalised_claims, CLAIM_KEY),
        CLOSED_COLUMNS,
        sum_insured=f"double(insured_amount) / if(claim_type = {literal(INCOME)}, 12, 1)",
        **parse_day_first_columns(*_CLAIM_DATES, "decision_date"),
    )


def clean_ledger(
    legacy_payments: DataFrame, lookups: DataFrame, dates: ReportingDates
) -> DataFrame:
    """Return payments processed within the legacy period, with normalised claim keys and parsed dates."""
    parsed_df = with_column_no_pushdown(
        legacy_payments, "processed_date", day_first("processed_date")
    )
    in_period_df = parsed_df.filter(f"processed_date < {literal(dates.legacy_end)}")
    normalised_df = extend(
        in_period_df, member_number=whole_number_text("member_number")
    )
    return extend(
        with_standard_type(normalised_df, lookups, "payment_type"),
        **parse_day_first_columns("start_date", "end_date"),
    )


def consolidate_payments(ledger: DataFrame) -> DataFrame:
    """Aggregate the total paid and payment period per claim. Each is null if any of its input values is null."""
    return aggregate(
        ledger,
        CLAIM_KEY,
        amount_paid=money(aggregate_or_null("sum", "gross_amount")),
        first_paid=aggregate_or_null("min", "start_date"),
        last_paid=aggregate_or_null("max", "end_date"),
        processed_date="min_by(processed_date, row_no)",
        multiple_payments="count(*) > 1",
    )
