"""Distinct counts, quantiles and heavy hitters computed from mergeable sketches and partial aggregates."""

from pyspark.sql import DataFrame

from claimloom.functions.dates import day_first
from claimloom.functions.logic import literal
from claimloom.functions.numbers import whole_number_text
from claimloom.operators.columns import aggregate, extend, with_column_no_pushdown
from claimloom.operators.groups import rollup_subtotals
from claimloom.options import DEFAULT_RULES, RuleSettings

# A HyperLogLog sketch with 2^14 registers has a standard error of about 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_members_paid(legacy_payments: DataFrame) -> DataFrame:
    """Count ``payments`` (exact) and distinct ``members`` (approximate) per scheme and year, per scheme and overall.

    One sketch is built per scheme and year; the higher rollup levels merge those sketches.
    """
    dimensions = ["scheme_number", "paid_year"]
    payments = with_column_no_pushdown(
        legacy_payments, "member_number", whole_number_text("member_number")
    )
    payments = with_column_no_pushdown(
        payments, "paid_year", f"year({day_first('processed_date')})"
    )
    sketches = aggregate(
        payments.filter("member_number IS NOT NULL AND paid_year IS NOT NULL"),
        dimensions,
        payments="count(*)",
        sketch=f"hll_sketch_agg(member_number, {SKETCH_PRECISION})",
    )
    return rollup_subtotals(
        sketches,
        dimensions,
        payments="coalesce(sum(payments), 0)",
        members="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def estimate_decision_delays(
    register: DataFrame, rules: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median and tail percentiles of days from notification to decision, per claim type and year."""
    decided_claims = register.filter(
        f"notified_date BETWEEN {literal(rules.earliest_date)} AND decision_date"
    )
    quantiles = ", ".join(map(str, DELAY_QUANTILES.values()))
    delay_stats = aggregate(
        extend(decided_claims, notified_year="year(notified_date)"),
        ["claim_type", "notified_year"],
        claims="count(*)",
        delays=f"percentile_approx(datediff(decision_date, notified_date), array({quantiles}), {QUANTILE_ACCURACY})",
    )
    return extend(
        delay_stats,
        **{name: f"delays[{index}]" for index, name in enumerate(DELAY_QUANTILES)},
    ).drop("delays")


def find_frequent_payees(
    legacy_payments: DataFrame, threshold_divisor: int = 2_000
) -> DataFrame:
    """Return the raw member numbers found on at least ``1 / threshold_divisor`` of the ledger rows that have one.

    Map-side partial aggregation means a bulk account shuffles only one row per task. The counts are exact.
    """
    payees = legacy_payments.filter("member_number IS NOT NULL")
    counts = aggregate(payees, ["member_number"], payments="count(*)")
    with_total = counts.withColumn("total_rows", payees.selectExpr("count(*)").scalar())
    return with_total.filter(f"payments * {threshold_divisor} >= total_rows")
