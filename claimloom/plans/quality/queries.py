"""Data quality queries over the claim register in a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.quality import rules, summaries
from claimloom.plans.quality.benefit_period import with_benefit_period
from claimloom.plans.quality.checking import find_rule_violations, add_exception_columns
from claimloom.sources.extracts import Extracts


def _read_register(spark: SparkSession, folder: str) -> DataFrame:
    return Extracts(spark, folder)["claim_register"]


def missing_value_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return violations of the missing-value rules."""
    return find_rule_violations(
        _read_register(spark, folder), rules.MISSING_VALUE_RULES
    )


def outcome_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return violations of the rules that validate an outcome against its decision date and sum insured."""
    return find_rule_violations(_read_register(spark, folder), rules.outcome_rules())


def payment_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return violations of the rules that validate payments against the outcome and sum insured."""
    return find_rule_violations(_read_register(spark, folder), rules.payment_rules())


def date_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return violations of the date order and plausibility rules."""
    return find_rule_violations(_read_register(spark, folder), rules.date_rules())


def benefit_period_overrun(spark: SparkSession, folder: str) -> DataFrame:
    """Return each income claim's benefit period and whether the months paid exceed it by more than 10%."""
    periods = with_benefit_period(_read_register(spark, folder).filter(rules.IS_INCOME))
    return periods.selectExpr(
        "row_no", "period_start", "period_end", "period_months", "overrun"
    )


def exception_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count claims-list exceptions by message, most frequent first."""
    return summaries.ranked_messages(
        add_exception_columns(_read_register(spark, folder))
    )


def scheme_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scheme's share of clean claims, amount paid on flagged claims and most frequent exception."""
    return summaries.build_scheme_scorecard(
        add_exception_columns(_read_register(spark, folder))
    )


def exception_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the exceptions that manual corrections resolved, left unresolved or introduced."""
    return summaries.summarize_corrections(
        add_exception_columns(_read_register(spark, folder))
    )


def exception_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of up to 25 claims per exception for manual review."""
    return summaries.sample_for_audit(
        add_exception_columns(_read_register(spark, folder))
    )
