"""Claims experience and paid development reports for pricing and reserving."""

from pyspark.sql import DataFrame

from claimloom.functions.logic import null_safe_isin
from claimloom.functions.numbers import sum_amounts, money, total
from claimloom.operators.columns import aggregate, extend
from claimloom.operators.groups import rollup_subtotals
from claimloom.options import DEFAULT_RULES, RuleSettings
from claimloom.plans.vocabulary import CLAIM_KEY


def summarize_claims_experience(
    claims: DataFrame, rules: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Return counts, amount paid and decline rate by scheme, claim type and year incurred, with subtotals."""
    dimensions = ["scheme_number", "claim_type", "event_year"]
    count_exprs = {
        "claims": "count(*)",
        "admitted": f"count_if({null_safe_isin('outcome', rules.paying_outcomes)})",
        "declined": f"count_if({null_safe_isin('outcome', rules.decline_outcomes)})",
    }
    base_totals = aggregate(
        extend(claims, event_year="year(event_date)"),
        dimensions,
        **count_exprs,
        paid="sum(amount_paid)",
    )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in count_exprs}
    rolled_up = rollup_subtotals(
        base_totals, dimensions, **sum_exprs, amount_paid=total("paid")
    )
    return extend(rolled_up, decline_rate="try_divide(declined, admitted + declined)")


def build_paid_triangle(
    ledger: DataFrame,
    claims: DataFrame,
    last_year: int,
    rules: RuleSettings = DEFAULT_RULES,
) -> DataFrame:
    """Return incremental and cumulative ``paid`` amounts by claim type, year incurred and ``development`` year.

    Excludes payments with no matching claim, on claims with a placeholder date, or made before the year incurred.
    """
    cohort_keys = ["claim_type", "event_year"]
    yearly_payments = aggregate(
        extend(ledger, paid_year="year(processed_date)"),
        [*CLAIM_KEY, "paid_year"],
        paid="sum(gross_amount)",
    )
    incurred_years = aggregate(claims, CLAIM_KEY, event_year="year(min(event_date))")
    valid_payments = yearly_payments.join(incurred_years, list(CLAIM_KEY)).filter(
        f"event_year BETWEEN {rules.earliest_date.year} AND paid_year"
    )
    # A cohort has one entry per calendar year, so its map and its window partition stay small.
    yearly_totals = aggregate(
        valid_payments, [*cohort_keys, "paid_year"], paid="sum(paid)"
    )
    cohorts = aggregate(
        yearly_totals,
        cohort_keys,
        paid_in="map_from_entries(collect_list(struct(paid_year, paid)))",
    )
    development_grid = cohorts.selectExpr(
        "*", f"explode(sequence(0, {last_year} - event_year)) AS development"
    )
    triangle = extend(
        development_grid, paid=sum_amounts("paid_in[event_year + development]")
    ).drop("paid_in")
    return extend(
        triangle,
        cumulative_paid=money(
            f"sum(paid) OVER (PARTITION BY {', '.join(cohort_keys)} ORDER BY development)"
        ),
    )
