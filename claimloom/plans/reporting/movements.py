"""Point-in-time snapshots and period movements of the claims portfolio."""

from datetime import date

from pyspark.sql import DataFrame

from claimloom.functions.logic import case_when, literal, null_safe_isin
from claimloom.functions.numbers import total
from claimloom.operators.columns import aggregate, extend
from claimloom.options import DEFAULT_RULES, RuleSettings
from claimloom.periods import ReportingDates
from claimloom.plans.current.benefits import with_outcome_as_at, reportable


def summarize_month_end_outcomes(
    benefits: DataFrame, dates: ReportingDates, rules: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Aggregate reportable benefits by claim type and outcome at each month end.

    Covers the month of ``dates.cutover`` through the month of ``dates.end``.
    """
    months = f"sequence({literal(dates.cutover.replace(day=1))}, {literal(dates.end)}, INTERVAL 1 MONTH)"
    snapshots = benefits.selectExpr("*", f"explode({months}) AS month").selectExpr(
        "*", "last_day(month) AS as_at"
    )
    return aggregate(
        with_outcome_as_at(reportable(snapshots, "as_at"), "as_at", rules),
        ["as_at", "claim_type", "outcome"],
        benefit_count="count(*)",
        benefit_amount=total("benefit_amount"),
    )


def _half_year_start(date_expr: str) -> str:
    return f"add_months(trunc({date_expr}, 'year'), if(month({date_expr}) > 6, 6, 0))"


def compute_half_year_movements(
    claims: DataFrame,
    start_date: date,
    end_date: date,
    rules: RuleSettings = DEFAULT_RULES,
) -> DataFrame:
    """Return opening, notified, decided and closing counts per claim type and half-year in the date range.

    Opening and closing counts are of undecided claims. A claim is decided once it has a decided outcome
    and a decision date, but no earlier than its notification date.
    """
    outcome_groups = dict(
        admitted=rules.paying_outcomes,
        declined=rules.decline_outcomes,
        withdrawn=rules.withdraw_outcomes,
    )
    decision_expr = case_when(
        (null_safe_isin("outcome", outcomes), name)
        for name, outcomes in outcome_groups.items()
    )
    claim_periods = extend(
        claims.filter("notified_date IS NOT NULL"),
        notified_in=_half_year_start("notified_date"),
        decided_in=_half_year_start("greatest(decision_date, notified_date)"),
        decision=f"if(decision_date IS NULL, NULL, {decision_expr})",
    )
    claim_counts = aggregate(
        claim_periods,
        ["claim_type", "notified_in", "decided_in", "decision"],
        claims="count(*)",
    )
    periods = f"sequence({_half_year_start(literal(start_date))}, {literal(end_date)}, INTERVAL 6 MONTHS)"

    def count_claims_if(condition: str) -> str:
        return f"sum(if({condition}, claims, 0))"

    return aggregate(
        claim_counts.selectExpr("*", f"explode({periods}) AS period_start"),
        ["claim_type", "period_start"],
        opening=count_claims_if(
            "notified_in < period_start AND (decision IS NULL OR decided_in >= period_start)"
        ),
        notified=count_claims_if("notified_in = period_start"),
        **{
            name: count_claims_if(f"decision = '{name}' AND decided_in = period_start")
            for name in outcome_groups
        },
        closing=count_claims_if(
            "notified_in <= period_start AND (decision IS NULL OR decided_in > period_start)"
        ),
    )
