"""Reporting queries over a folder of extracts, using the default reporting dates."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.periods import DEFAULT_DATES
from claimloom.plans.current.system import CurrentSystem
from claimloom.plans.legacy.merging import merge_reports
from claimloom.plans.legacy.system import LegacySystem
from claimloom.plans.register import get_latest_versions
from claimloom.plans.reporting import estimates, experience, movements
from claimloom.sources.extracts import Extracts


def scheme_claims_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Return claims experience for tender pricing by scheme, claim type and year incurred, with subtotals."""
    return experience.summarize_claims_experience(
        get_latest_versions(Extracts(spark, folder)["claim_register"])
    )


def paid_development_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative paid triangle of legacy claims by claim type, year incurred and development year."""
    legacy = LegacySystem(Extracts(spark, folder))
    claims = merge_reports(legacy.reports().unpaid())
    return experience.build_paid_triangle(
        legacy.ledger(), claims, legacy.dates.legacy_end.year
    )


def month_end_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcomes of current-system benefits as at each month end since the cut-over."""
    return movements.summarize_month_end_outcomes(
        CurrentSystem(Extracts(spark, folder)).benefits(), DEFAULT_DATES
    )


def half_year_claim_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Compute half-yearly movements of undecided claims for regulatory returns."""
    claims = get_latest_versions(Extracts(spark, folder)["claim_register"])
    return movements.compute_half_year_movements(
        claims, DEFAULT_DATES.legacy_start, DEFAULT_DATES.end
    )


def approx_members_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct members paid per scheme and year, per scheme and overall."""
    return estimates.estimate_members_paid(Extracts(spark, folder)["legacy_payments"])


def approx_decision_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail percentiles of days to decision, per claim type and year."""
    return estimates.estimate_decision_delays(Extracts(spark, folder)["claim_register"])


def frequent_payees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the member numbers with at least 0.05% of ledger rows, such as bulk and suspense accounts."""
    return estimates.find_frequent_payees(Extracts(spark, folder)["legacy_payments"])
