"""Deduplicate claim versions in the manually edited register, where corrections arrive as later rows."""

from pyspark.sql import DataFrame

from claimloom.operators.picking import last_per_key
from claimloom.plans.vocabulary import REGISTER_KEY

# A row with neither identifier cannot be distinguished from other claims.
HAS_CLAIM_NUMBER = "(member_number IS NOT NULL OR benefit_id IS NOT NULL)"


def get_latest_versions(register: DataFrame) -> DataFrame:
    """Return the full latest row of each claim that has an identifier, with its count of ``versions``."""
    return combine_versions(
        register.filter(HAS_CLAIM_NUMBER).selectExpr("*", "1L AS versions")
    )


def combine_versions(claims: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per claim, summing the ``versions`` counts."""
    return last_per_key(
        claims, REGISTER_KEY, "row_no", versions="sum(versions)"
    ).selectExpr(*claims.columns)
