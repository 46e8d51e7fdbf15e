"""Current-system queries over a folder of extracts, with the default dates."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.periods import EXTERNAL_DATES
from claimloom.plans.current import cases, external, payments, review, rollups
from claimloom.plans.current.benefits import (
    flag_possible_duplicates,
    find_possible_duplicates,
    possible_duplicates_in_pieces,
)
from claimloom.plans.current.system import CurrentSystem
from claimloom.sources.extracts import Extracts


def system_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total the valid system payments since the cut-over per benefit id."""
    return CurrentSystem(Extracts(spark, folder)).system_totals()


def sheet_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total the manually entered payments per sheet and raw benefit id."""
    return payments.aggregate_sheet_payments(
        payments.clean_sheet_lines(Extracts(spark, folder)["payment_lines"])
    )


def benefit_paid_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Combine each Group benefit's system and sheet payments into one total and one paid period."""
    paid_benefits = CurrentSystem(Extracts(spark, folder)).paid_benefits()
    return paid_benefits.selectExpr(
        "benefit_id",
        "system_paid",
        "sheet_paid",
        "amount_paid",
        "first_paid",
        "last_paid",
        "processed_date",
    )


def uncounted_sheet_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Total, per Group benefit, the sheet payments excluded only because their id contains whitespace."""
    extracts = Extracts(spark, folder)
    return payments.find_uncounted_sheet_totals(
        extracts["payment_lines"], extracts["benefits"]
    )


def payment_line_disposition(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise all system payment lines by disposition: counted for a Group benefit, or the reason for exclusion."""
    current = CurrentSystem(Extracts(spark, folder))
    return payments.summarise_line_dispositions(
        current.system_lines(), current.extracts["benefits"], current.dates
    )


def external_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total the external system's payments, gross of tax, per external claim number."""
    return CurrentSystem(Extracts(spark, folder), EXTERNAL_DATES).external_totals()


def external_payment_links(spark: SparkSession, folder: str) -> DataFrame:
    """Classify external totals by whether they match exactly one claim or need manual linking."""
    current = CurrentSystem(Extracts(spark, folder), EXTERNAL_DATES)
    row_counts = current.with_row_counts(
        current.fold_members(current.unpaid_benefits(), ["external_claim"])
    )
    return external.classify_external_links(
        row_counts.select("benefit_id", "external_claim", "rows"),
        current.external_totals(),
    )


def external_payment_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise, by claim type, how amounts paid change when payments are sourced from the external system."""
    current = CurrentSystem(Extracts(spark, folder), EXTERNAL_DATES)
    extra_columns = [
        "claim_type",
        "external_claim",
        "amount_paid",
        "own_amount_paid",
        "sheet_paid",
    ]
    members = current.fold_members(current.paid_benefits(), extra_columns)
    return external.reconcile_external_payments(
        current.with_row_counts(members), members, current.external_totals()
    )


def benefit_claim_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Group benefit's standard claim type and whether it is an additional benefit."""
    benefits = CurrentSystem(Extracts(spark, folder)).benefits()
    return benefits.selectExpr("benefit_id", "benefit_name", "claim_type", "additional")


def benefit_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Group benefit's outcome as at the end date, with later decisions rolled back."""
    current = CurrentSystem(Extracts(spark, folder))
    return current.at_end(current.benefits()).selectExpr(
        "benefit_id",
        "open_status",
        "status",
        "closed_reason",
        "closed_category",
        "decision_date",
        "outcome",
    )


def possible_duplicate_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return policies with multiple Group benefits of the same claim type, along with their cases."""
    return find_possible_duplicates(CurrentSystem(Extracts(spark, folder)).benefits())


def possible_duplicate_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``possible_duplicate_claims`` with case lists split into numbered chunks to support any group size."""
    return possible_duplicates_in_pieces(
        CurrentSystem(Extracts(spark, folder)).benefits()
    )


def duplicate_benefit_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag Group benefits that share a policy and claim type with others, and identify the first of them."""
    return flag_possible_duplicates(CurrentSystem(Extracts(spark, folder)).benefits())


def latest_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Return each case's cause of claim, from its latest primary diagnosis or cause of death."""
    return cases.get_latest_diagnoses(Extracts(spark, folder)["case_records"])


def latest_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest fund membership record for each policy."""
    return cases.get_latest_memberships(Extracts(spark, folder)["case_records"]).drop(
        "versions"
    )


def derive_benefits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Group benefit with its type, outcome, payments, claimant, policy, scheme and cause."""
    return CurrentSystem(Extracts(spark, folder)).derived_benefits()


def rollup_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each Group benefit, the flags warning that its case may roll up incorrectly."""
    current = CurrentSystem(Extracts(spark, folder))
    annotated = current.noted(rollups.with_note_aggregates(current.benefits()))
    return annotated.selectExpr("benefit_id", *rollups.ROLLUP_NOTES, "rollup_notes")


def rollup_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the core and additional benefits with their pension contributions added."""
    current = CurrentSystem(Extracts(spark, folder))
    return current.with_contributions(current.paid_benefits()).selectExpr(
        "benefit_id",
        "case_number",
        "contribution_id",
        "additional_contribution_id",
        "own_amount_paid AS own_paid",
        *rollups.AMOUNT_COLUMNS,
    )


def rollup_additional(spark: SparkSession, folder: str) -> DataFrame:
    """Return the benefits after rolling decided additional benefits up into their core benefit."""
    current = CurrentSystem(Extracts(spark, folder))
    rolled_up = current.folded(current.paid_benefits())
    return rolled_up.selectExpr(
        "benefit_id", "additional_id", "case_number", "outcome", *rollups.AMOUNT_COLUMNS
    )


def lossless_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up benefits so that each benefit's amounts are counted in exactly one row."""
    current = CurrentSystem(Extracts(spark, folder))
    return rollups.roll_up_losslessly(current.at_end(current.paid_benefits()))


def additional_review_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return core benefits that include a rolled-up additional amount, for claims staff to review by case."""
    return review.find_rollup_targets(
        CurrentSystem(Extracts(spark, folder)).noted_folds()
    )


def rollup_money_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return cases where the rollup drops or double-counts amounts."""
    current = CurrentSystem(Extracts(spark, folder))
    return rollups.reconcile_rollup_amounts(
        rollups.with_case_aggregates(current.at_end(current.paid_benefits()))
    )
