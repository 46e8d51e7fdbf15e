"""Legacy-system queries over a folder of extracts, using the default reporting dates."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.legacy import audits, merging
from claimloom.plans.legacy.system import LegacySystem
from claimloom.sources.extracts import Extracts


def clean_open_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return open claims with standard types and a single sum insured column, excluding placeholder names."""
    return LegacySystem(Extracts(spark, folder)).open()


def clean_old_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record per claim from the historical open-claims reports."""
    return LegacySystem(Extracts(spark, folder)).old()


def clean_closed_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return claims finalised in the legacy period, dropping all rows with a duplicate key."""
    return LegacySystem(Extracts(spark, folder)).closed()


def consolidate_legacy_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the ledger to the total paid and payment period per claim."""
    return LegacySystem(Extracts(spark, folder)).payments()


def combine_open_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Union the open claims with those found only in historical reports."""
    legacy = LegacySystem(Extracts(spark, folder))
    return merging.combine_open(legacy.open(), legacy.old())


def merge_legacy_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Merge open claims, closed claims and payments field by field, filling nulls from historical reports."""
    return merging.merge_reports(LegacySystem(Extracts(spark, folder)).reports())


def classify_legacy_claims(
    spark: SparkSession, folder: str, drop_excluded: bool = False
) -> DataFrame:
    """Return the merged claims with their standard outcome, excluding those set up in error.

    ``drop_excluded`` drops the claims mapped to 'Exclude' and keeps the unmapped ones instead.
    """
    return LegacySystem(Extracts(spark, folder)).classified(drop_excluded=drop_excluded)


def reportable_legacy_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classified claims, dropping those mapped to 'Exclude' and keeping unmapped ones."""
    return classify_legacy_claims(spark, folder, drop_excluded=True)


def standardise_claim_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise outcomes and claim types in the claims database and both regulator returns."""
    return LegacySystem(Extracts(spark, folder)).returns()


def duplicate_closed_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closed claims dropped as duplicates during cleaning, with their amounts."""
    return audits.find_duplicate_claims(
        LegacySystem(Extracts(spark, folder)).finalised()
    )


def unclassified_legacy_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise claims dropped during classification, grouped by the codes missing from the outcome map."""
    legacy = LegacySystem(Extracts(spark, folder))
    return audits.find_unclassified_codes(
        merging.merge_reports(legacy.reports()), legacy.lookups
    )


def legacy_field_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each report supplies each merged field and how often the reports conflict."""
    return audits.summarise_field_sources(
        merging.join_sources(LegacySystem(Extracts(spark, folder)).reports().unpaid())
    )


def return_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting dates and outcomes within or across the external returns."""
    return audits.find_conflicting_returns(
        LegacySystem(Extracts(spark, folder)).returns()
    )


def legacy_paid_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each claim's total in the closed-claims report against its ledger total."""
    legacy = LegacySystem(Extracts(spark, folder))
    return audits.reconcile_paid(legacy.closed(), legacy.payments())


def income_payment_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's continuous income payment periods and the days paid more than once."""
    return audits.build_income_spells(LegacySystem(Extracts(spark, folder)).ledger())
