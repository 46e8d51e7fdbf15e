"""Query entry points: each runs a job with default parameters in a scratch folder and returns its main table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs.audits import (
    run_lineage_job,
    run_restatement_job,
    run_rule_impact_job,
)
from claimloom.jobs.bind import run_bind_job, run_scheme_list_job
from claimloom.jobs.current import (
    run_claims_review_job,
    run_current_job,
    write_descoped_benefits,
    write_unmatched_payments,
)
from claimloom.jobs.legacy import run_legacy_job
from claimloom.jobs.quality import run_quality_job, run_tender_job
from claimloom.jobs.refresh import run_refresh
from claimloom.options import DEFAULT_OPTIONS, DEFAULT_RULES, StageOptions
from claimloom.periods import DEFAULT_DATES, EXTERNAL_DATES, ReportingDates
from claimloom.plans.current.payments import (
    find_paid_descoped_benefits,
    find_unmatched_sheet_lines,
)
from claimloom.plans.current.system import CurrentSystem
from claimloom.plans.legacy.system import LegacySystem
from claimloom.plans.vocabulary import CLAIM_KEY
from claimloom.session import run_concurrently
from claimloom.sources.deliveries import Delivery
from claimloom.sources.extracts import Extracts
from claimloom.sources.storage import materialize, create_scratch_folder
from claimloom.sources.tables import write_table


def legacy_claims_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the legacy claims table, with corrections from the claims database and the regulator returns."""
    return run_legacy_job(
        Extracts(spark, folder), create_scratch_folder(spark, "legacy")
    )


def current_claims_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current claims table, with contributions and additional benefits rolled up."""
    return run_current_job(
        Extracts(spark, folder), create_scratch_folder(spark, "current")
    )


def current_claims_external_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current claims table with the external system's payments and the fund's member details."""
    output = create_scratch_folder(spark, "current")
    return run_current_job(
        Extracts(spark, folder),
        output,
        EXTERNAL_DATES,
        StageOptions(external_payments=True),
    )


def bind_claims_job(spark: SparkSession, folder: str) -> DataFrame:
    """Combine both systems' claims by merging migrated claims and appending current-only claims."""
    extracts = Extracts(spark, folder)
    output = create_scratch_folder(spark, "bind")
    legacy_path = f"{output}/legacy_claims.parquet"
    current_path = f"{output}/current_claims.parquet"
    run_concurrently(
        spark,
        lambda: write_table(
            LegacySystem(extracts).claims(), legacy_path, keys=CLAIM_KEY
        ),
        lambda: write_table(
            CurrentSystem(extracts).claims(), current_path, keys=["benefit_id"]
        ),
    )
    return run_bind_job(
        spark,
        legacy_path,
        current_path,
        extracts["claim_links"],
        output,
        DEFAULT_DATES.run,
    )


def quality_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the register's rows with their tender and claims exceptions."""
    return run_quality_job(
        Extracts(spark, folder)["claim_register"],
        create_scratch_folder(spark, "quality"),
    )


def full_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run all four stages on the raw extracts and return the checked claims of both systems."""
    return run_refresh(Extracts(spark, folder), create_scratch_folder(spark, "refresh"))


def scheme_list_extract_job(
    spark: SparkSession, folder: str, list_name: str = "trustee_review"
) -> DataFrame:
    """Return the combined claims for the schemes in the named list."""
    return run_scheme_list_job(
        Extracts(spark, folder), list_name, create_scratch_folder(spark, "schemes")
    )


def restatement_job(
    spark: SparkSession, folder: str, list_name: str = "trustee_review"
) -> DataFrame:
    """Report how a scheme list's claims change with external payments, stripped sheet ids and 'Exclude' dropped."""
    restated_config = EXTERNAL_DATES, StageOptions(
        drop_excluded=True, external_payments=True, strip_sheet_ids=True
    )
    output = create_scratch_folder(spark, "restatement")
    return run_restatement_job(
        Extracts(spark, folder),
        output,
        (DEFAULT_DATES, DEFAULT_OPTIONS),
        restated_config,
        list_name,
    )


def rule_change_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report how a set of rule changes spanning every stage would affect outcomes, exceptions and amounts."""
    proposed_rules = DEFAULT_RULES.edited(
        placeholder_names={"remove": ["bulk member 1"]},
        valid_payment_statuses={"remove": ["Approved"]},
        undecided_statuses={"add": ["On Hold"]},
        descoped_reasons={"add": ["Recovered"]},
        folded_outcomes={"remove": ["Withdraw"]},
        undetermined_outcomes={"add": ["Transferred"]},
        earliest_date=date(2011, 1, 1),
    )
    return run_rule_impact_job(
        Extracts(spark, folder), create_scratch_folder(spark, "impact"), proposed_rules
    )


def benefit_lineage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trace where each benefit is filtered out, or how many times its amount is counted in the combined table."""
    return run_lineage_job(
        Extracts(spark, folder), create_scratch_folder(spark, "lineage")
    )


def claims_review_job(
    spark: SparkSession, folder: str, end: date = date(2019, 10, 16)
) -> DataFrame:
    """Return each current claim as at ``end`` with its duplicate flag and amount breakdown."""
    return run_claims_review_job(
        Extracts(spark, folder),
        create_scratch_folder(spark, "review"),
        ReportingDates(end=end),
    )


def tender_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the register's claims from the last five years with their tender exceptions, partitioned by scheme."""
    return run_tender_job(
        Extracts(spark, folder)["claim_register"],
        create_scratch_folder(spark, "tender"),
    )


def unmatched_sheet_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Report manually entered payments whose benefit id matches no Group benefit, for finance to correct."""
    extracts = Extracts(spark, folder)
    unmatched_payments = materialize(
        find_unmatched_sheet_lines(extracts["payment_lines"], extracts["benefits"])
    )
    write_unmatched_payments(
        unmatched_payments, create_scratch_folder(spark, "current")
    )
    return unmatched_payments


def descoped_benefits_with_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Report benefits closed as illegitimate or duplicate whose payments must be reassigned."""
    descoped_benefits = materialize(
        find_paid_descoped_benefits(
            CurrentSystem(Extracts(spark, folder)).paid_benefits()
        )
    )
    write_descoped_benefits(
        descoped_benefits, create_scratch_folder(spark, "current"), DEFAULT_DATES.end
    )
    return descoped_benefits
