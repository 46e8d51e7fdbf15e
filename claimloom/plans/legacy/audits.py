"""Audits of rows dropped and conflicts silently resolved when building the legacy table, plus ledger analysis."""

from pyspark.sql import DataFrame

from claimloom.functions.dates import days_between_inclusive
from claimloom.functions.logic import case_when, from_source, literal
from claimloom.functions.numbers import sum_amounts, total
from claimloom.operators.columns import aggregate, project
from claimloom.operators.intervals import merge_periods
from claimloom.operators.joins import null_safe_join
from claimloom.plans.legacy.merging import (
    OUTCOME_CODES,
    SET_UP_IN_ERROR,
    SOURCE_PRIORITY,
    with_mapped_outcome,
)
from claimloom.plans.legacy.returns import SOURCES
from claimloom.plans.vocabulary import CLAIM_KEY, INCOME

OVERLAPPING_FIELDS = ("event_date", "notified_date", "decision_date", "outcome")


def find_duplicate_claims(finalised_claims: DataFrame) -> DataFrame:
    """Return claims that are dropped because they appear more than once in the closed report.

    A ``source_rows`` value of 1 means the duplicate came from the type mapping rather than the report.
    """
    source_rows = aggregate(
        finalised_claims, [*CLAIM_KEY, "row_no", "amount_paid"], copies="count(*)"
    )
    claims = aggregate(
        source_rows,
        CLAIM_KEY,
        copies="sum(copies)",
        source_rows="count(*)",
        first_row="min(row_no)",
        last_row="max(row_no)",
        amount_paid=total("amount_paid"),
    )
    return claims.filter("copies > 1")


def find_unclassified_codes(merged: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return code combinations whose claims are dropped during classification, with the reason and amount paid."""
    in_error = f"closed_reason = {literal(SET_UP_IN_ERROR)}"
    unclassified = with_mapped_outcome(
        merged, lookups.filter(f"({in_error}) IS NOT TRUE")
    ).filter("outcome IS NULL")
    reason = case_when(
        [(in_error, "set_up_in_error"), ("claim_type IS NULL", "no_type")],
        "'no_outcome'",
    )
    return aggregate(
        unclassified,
        OUTCOME_CODES,
        reason=reason,
        claims="count(*)",
        amount_paid=total("amount_paid"),
    )


def summarise_field_sources(claims: DataFrame) -> DataFrame:
    """Count how the merge resolves each field that has two source reports, over the rows of ``join_sources``.

    A value comes from the ``preferred`` report, is ``filled`` from the fallback report or is left ``missing``.
    ``overruled`` counts the preferred values that override a different fallback value.
    """
    stack_rows = [
        f"'{field}', '{sources[0]}', '{sources[1]}', "
        + ", ".join(f"string({from_source(source, field)})" for source in sources)
        for sources, fields in SOURCE_PRIORITY.items()
        for field in fields
        if len(sources) == 2
    ]
    group_keys = ["field", "first_source", "second_source"]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({', '.join(group_keys)}, one, other)"
    return aggregate(
        claims.selectExpr(stack_expr),
        group_keys,
        preferred="count(one)",
        filled="count_if(one IS NULL AND other IS NOT NULL)",
        missing="count_if(one IS NULL AND other IS NULL)",
        overruled="count_if(one != other)",
    )


def find_conflicting_returns(returns: DataFrame) -> DataFrame:
    """Find claim fields that have more than one distinct value across the standardised returns."""
    stack_args = ", ".join(
        f"'{field}', string({field})" for field in OVERLAPPING_FIELDS
    )
    unpivoted = returns.selectExpr(
        *CLAIM_KEY,
        "source",
        f"stack({len(OVERLAPPING_FIELDS)}, {stack_args}) AS (field, value)",
    ).dropna()
    source_exprs = (
        f"if(bool_or(source = '{source}'), '{source}', NULL)"
        for source in sorted(SOURCES)
    )
    field_stats = aggregate(
        unpivoted,
        [*CLAIM_KEY, "field"],
        distinct_values="count(DISTINCT value)",
        lowest="min(value)",
        highest="max(value)",
        sources=f"concat_ws(',', {', '.join(source_exprs)})",
    )
    return field_stats.filter("distinct_values > 1")


def reconcile_paid(closed_claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each claim's total in the cleaned closed report against its total in the ledger."""
    report = closed_claims.selectExpr(
        *CLAIM_KEY, "amount_paid AS report_paid", "true AS on_report"
    )
    ledger = payments.selectExpr(
        *CLAIM_KEY, "amount_paid AS ledger_paid", "true AS in_ledger"
    )
    state_conditions = [
        ("in_ledger IS NULL", "report_only"),
        ("on_report IS NULL", "ledger_only"),
        ("report_paid = ledger_paid", "equal"),
        ("report_paid != ledger_paid", "different"),
    ]
    return project(
        null_safe_join(report, ledger, CLAIM_KEY, "full"),
        [*CLAIM_KEY, "report_paid", "ledger_paid", "difference", "state"],
        difference=sum_amounts("report_paid", "-ledger_paid"),
        state=case_when(state_conditions, "'unknown'"),
    )


def build_income_spells(ledger: DataFrame) -> DataFrame:
    """Merge each member's income payment periods into continuous spells and count the overlapping days."""
    income_payments = ledger.filter(
        f"claim_type = {literal(INCOME)} AND member_number IS NOT NULL AND start_date <= end_date"
    )
    duration_days = days_between_inclusive("start_date", "end_date")
    return project(
        merge_periods(
            income_payments,
            ["member_number"],
            payments="1",
            amount_paid="gross_amount",
            days_paid=duration_days,
        ),
        [
            "member_number",
            "spell_start",
            "spell_end",
            "payments",
            "amount_paid",
            "overlap_days",
        ],
        spell_start="start_date",
        spell_end="end_date",
        amount_paid=sum_amounts("amount_paid"),
        overlap_days=f"days_paid - {duration_days}",
    )
