"""Case attributes from the detail extracts: claimant, policy, diagnosis and fund membership."""

from pyspark.sql import DataFrame

from claimloom.functions.dates import day_first, parse_day_first_columns
from claimloom.functions.logic import null_safe_isin, recode
from claimloom.operators.columns import aggregate, with_column_no_pushdown, project
from claimloom.operators.joins import skew_join_all, null_safe_join
from claimloom.operators.picking import first_per_key, last_per_key
from claimloom.plans.lookups import with_scheme_name

CASE_KEY = ["case_number"]

# Diagnosis types that can be the cause of a claim.
CAUSE_DIAGNOSES = ("Primary", "Cause of Death")

# The membership extract's gender codes; 'U' is unknown.
GENDER_CODES = {"M": "Male", "F": "Female", "U": None}

MEMBERSHIP_COLUMNS = (
    "policy_number",
    "row_no",
    "birth_date",
    "gender",
    "joined_date",
    "occupation_class",
)


def get_claimants(records: DataFrame) -> DataFrame:
    """Return claimant records that have a case number, with names lowercased. A case may have several."""
    return project(
        records.filter("kind = 'claimant' AND case_number IS NOT NULL"),
        ["case_number", "first_name", "last_name", "birth_date", "gender"],
        first_name="lower(first_name)",
        last_name="lower(last_name)",
        birth_date=day_first("birth_date"),
    )


def get_policies(records: DataFrame) -> DataFrame:
    """Return policy records that have a case number. A case may have several."""
    return project(
        records.filter("kind = 'policy' AND case_number IS NOT NULL"),
        [
            "case_number",
            "policy_number",
            "scheme_number",
            "legacy_claim_number",
            "joined_date",
        ],
        joined_date=day_first("joined_date"),
    )


def get_latest_diagnoses(records: DataFrame) -> DataFrame:
    """Return each case's latest dated primary diagnosis or cause of death as ``cause``. Ties go to the first row."""
    diagnoses = records.filter(
        f"kind = 'diagnosis' AND {null_safe_isin('diagnosis_type', CAUSE_DIAGNOSES)}"
    )
    with_dates = with_column_no_pushdown(
        diagnoses,
        "diagnosis_date",
        f"coalesce({day_first('start_date')}, {day_first('created_date')})",
    ).selectExpr(
        "case_number",
        "diagnosis_date",
        "coalesce(medical_code, medical_description) AS cause",
        "row_no",
    )
    return first_per_key(
        with_dates.filter("diagnosis_date IS NOT NULL"),
        CASE_KEY,
        "diagnosis_date DESC, row_no",
    ).drop("row_no")


def get_latest_memberships(records: DataFrame) -> DataFrame:
    """Return each policy's entire latest membership record and its count of ``versions``. Supports streaming input."""
    memberships = records.filter("kind = 'membership'").selectExpr(*MEMBERSHIP_COLUMNS)
    return project(
        last_per_key(memberships, ["policy_number"], "row_no", versions="count(*)"),
        [*MEMBERSHIP_COLUMNS, "versions"],
        gender=recode("gender", GENDER_CODES),
        **parse_day_first_columns("birth_date", "joined_date"),
    )


def find_fan_out_cases(records: DataFrame) -> DataFrame:
    """Find the cases that fan out in ``with_case_details``, with the number of ``copies`` of each benefit."""
    details = records.filter("kind IN ('claimant', 'policy')")
    fan_out_sql = "greatest(count_if(kind = 'claimant'), 1) * greatest(count_if(kind = 'policy'), 1)"
    return aggregate(details, CASE_KEY, copies=fan_out_sql).filter("copies > 1")


def with_case_details(
    benefits: DataFrame, records: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Add cause, claimant, policy and scheme details. A benefit fans out to one row per claimant and policy pair."""
    enriched = null_safe_join(
        benefits, get_latest_diagnoses(records).drop("diagnosis_date"), CASE_KEY
    )
    enriched = skew_join_all(
        enriched,
        [get_claimants(records), get_policies(records).drop("policy_number")],
        CASE_KEY,
    )
    return with_scheme_name(enriched, lookups)
