"""Cross-system queries over a folder of extracts, using the default reporting dates."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.periods import DEFAULT_DATES
from claimloom.plans.current.payments import filter_reportable_lines
from claimloom.plans.current.system import CurrentSystem
from claimloom.plans.legacy.system import LegacySystem
from claimloom.plans.linking import key_map, people
from claimloom.plans.linking.binding import Binding
from claimloom.plans.linking.system import build_binding
from claimloom.sources.extracts import Extracts


def _links(extracts: Extracts) -> DataFrame:
    return key_map.clean_links(extracts["claim_links"])


def clean_claim_links(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the key map into member number, standard claim type and benefit id."""
    return _links(Extracts(spark, folder))


def claim_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the key map for duplicate, orphaned and many-to-many links that could duplicate or drop claims."""
    extracts = Extracts(spark, folder)
    return key_map.audit_links(
        _links(extracts), LegacySystem(extracts).open(), extracts["benefits"]
    )


def claim_link_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of claims and benefits in the key map."""
    return key_map.cluster_links(_links(Extracts(spark, folder)))


def benefit_renumbering(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each renumbered benefit id to its final id, flagging those that lead to a cycle."""
    return key_map.resolve_renumbered_ids(Extracts(spark, folder)["claim_links"])


def link_legacy_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each legacy claim with its migrated benefit, summing the amounts paid by both systems."""
    return build_binding(Extracts(spark, folder)).migrated(DEFAULT_DATES.run_date)


def current_only_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current claims with no linked legacy claim, using the combined table's schema."""
    extracts = Extracts(spark, folder)
    legacy = LegacySystem(extracts)
    # Only the set of legacy claim keys is needed here, and neither payments nor returns change it.
    legacy_df = legacy.classified(legacy.reports().unpaid())
    return Binding(
        legacy_df, CurrentSystem(extracts).claims(), _links(extracts)
    ).current_only()


def unlinked_claim_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest current cases for open claims missing from the key map, using dates and fuzzy name matching."""
    extracts = Extracts(spark, folder)
    unlinked_df = people.find_unlinked_claims(
        LegacySystem(extracts).open(), _links(extracts)
    )
    return people.find_candidate_cases(
        unlinked_df, CurrentSystem(extracts).benefits(), extracts["case_records"]
    )


def claimant_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster current cases by person to find repeat and duplicate claimants."""
    return people.cluster_cases_by_person(Extracts(spark, folder)["case_records"])
