"""Benefit period calculation and overrun detection for income claims."""

from pyspark.sql import DataFrame

from claimloom.functions.dates import (
    try_add_months,
    try_add_period,
    whole_months_between,
)
from claimloom.operators.columns import extend

# Percentage by which the duration implied by payments may exceed the benefit period.
TOLERANCE_PERCENT = 10

# A benefit period is either 'to age N' or a number of years.
_YEARS_PATTERN = r"(?:to age |^(?=\d+\z))(\d+)"


def with_benefit_period(claims: DataFrame) -> DataFrame:
    """Add ``period_start``, ``period_end``, the fractional duration ``period_months`` and an ``overrun`` flag.

    The period starts when the waiting period ends. ``overrun`` is true if the amount paid divided by the
    monthly benefit exceeds ``period_months`` by more than the tolerance, and false if a required input is null.
    """
    df = extend(
        claims,
        period_start=try_add_period("event_date", "waiting_period", "waiting_units"),
        _term=f"12L * try_cast(nullif(regexp_extract(benefit_period, r'{_YEARS_PATTERN}', 1), '') AS int)",
    )
    term_start = "if(contains(benefit_period, 'to age'), birth_date, period_start)"
    df = extend(df, period_end=try_add_months(term_start, "_term"))
    df = extend(df, _months=whole_months_between("period_start", "period_end"))
    partial_month_start = "add_months(period_start, _months)"
    df = extend(
        df,
        _days=f"datediff(period_end, {partial_month_start})",
        _month_days=f"datediff(add_months(period_start, _months + 1), {partial_month_start})",
    )
    # Cross-multiply instead of dividing so that rounding errors cannot flag a claim exactly at the limit.
    paid = "amount_paid * (100 * _month_days)"
    allowed = f"benefit_amount * ({100 + TOLERANCE_PERCENT} * (_months * _month_days + _days))"
    df = extend(
        df,
        period_months="_months + _days / _month_days",
        overrun=f"coalesce(if(benefit_amount < 0, {paid} < {allowed}, {paid} > {allowed}), false)",
    )
    return df.drop("_term", "_months", "_days", "_month_days")
