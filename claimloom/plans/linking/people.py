"""Entity resolution for claimants across claims and cases."""

from pyspark.sql import DataFrame

from claimloom.operators.columns import aggregate, extend
from claimloom.operators.graph import build_star_edges, with_cluster_id
from claimloom.operators.joins import null_safe_join, semi_join, anti_join
from claimloom.operators.similarity import find_similar_texts
from claimloom.plans.current.cases import CASE_KEY, get_claimants, get_policies
from claimloom.plans.vocabulary import CLAIM_KEY
from claimloom.sources.storage import materialize

MAX_NAME_EDITS = 2

# Name matching is blocked on birth date and event date. To limit fan-out, a case with more event dates than
# this is blocked on birth date alone, and the event date is checked after matching.
EVENT_DATE_COUNT_THRESHOLD = 8

_BLOCKING_KEY = ["event", "birth_date"]
_FULL_NAME = "first_name || ' ' || last_name AS text"


def find_unlinked_claims(open_claims: DataFrame, links: DataFrame) -> DataFrame:
    """Return the cleaned open claims that have a non-null claim key but no link to a benefit."""
    return anti_join(open_claims.dropna(subset=CLAIM_KEY), links.dropna(), CLAIM_KEY)


def find_candidate_cases(
    claims: DataFrame, benefits: DataFrame, case_records: DataFrame
) -> DataFrame:
    """Find candidate cases for each legacy claim by exact event and birth dates and a fuzzy name match.

    ``distance`` is the edit distance between the names, and ``best`` flags each claim's closest match.
    """
    events_df = benefits.selectExpr(*CASE_KEY, "event_date").distinct()
    event_counts_df = null_safe_join(
        events_df, aggregate(events_df, CASE_KEY, dates="count(*)"), CASE_KEY
    )
    blocks_df = event_counts_df.selectExpr(
        *CASE_KEY,
        f"if(dates > {EVENT_DATE_COUNT_THRESHOLD}, 'any', string(event_date)) AS event",
    ).distinct()
    claimants_df = null_safe_join(
        get_claimants(case_records).selectExpr(*CASE_KEY, "birth_date", _FULL_NAME),
        blocks_df,
        CASE_KEY,
        "inner",
    )
    explode_blocks_expr = "explode(array(string(event_date), 'any')) AS event"
    probe_df = materialize(
        claims.selectExpr(
            *CLAIM_KEY, "event_date", "birth_date", _FULL_NAME, explode_blocks_expr
        )
    ).dropna()
    target_df = materialize(semi_join(claimants_df, probe_df, _BLOCKING_KEY).distinct())
    pairs_df = (
        find_similar_texts(
            semi_join(probe_df, target_df, _BLOCKING_KEY),
            target_df,
            _BLOCKING_KEY,
            MAX_NAME_EDITS,
        )
        .join(
            probe_df.distinct().withColumnRenamed("text", "probe_text"),
            [*_BLOCKING_KEY, "probe_text"],
        )
        .join(
            target_df.withColumnRenamed("text", "target_text"),
            [*_BLOCKING_KEY, "target_text"],
        )
        .join(events_df, [*CASE_KEY, "event_date"], "left_semi")
    )
    matches_df = aggregate(
        pairs_df, [*CLAIM_KEY, "case_number"], distance="min(distance)"
    )
    best_matches_df = aggregate(
        matches_df, CLAIM_KEY, best="min(struct(distance, case_number)).case_number"
    )
    return extend(
        null_safe_join(matches_df, best_matches_df, CLAIM_KEY),
        best="best = case_number",
    )


def cluster_cases_by_person(case_records: DataFrame) -> DataFrame:
    """Cluster cases by person, using the lowest case number as the cluster id.

    Cases share a cluster if they are transitively connected by policy number, or by name and birth date.
    """
    person_key = ["first_name", "last_name", "birth_date"]
    policies_df = get_policies(case_records).filter("policy_number != ''")
    claimants_df = get_claimants(case_records).filter(
        "first_name != '' AND last_name != '' AND birth_date IS NOT NULL"
    )
    edges_df = build_star_edges(policies_df, "case_number", ["policy_number"]).union(
        build_star_edges(claimants_df, "case_number", person_key)
    )
    cases_df = (
        case_records.filter("kind IN ('claimant', 'policy')")
        .selectExpr("case_number")
        .dropna()
        .distinct()
    )
    clustered_df = with_cluster_id(cases_df, "case_number", edges_df)
    return null_safe_join(
        clustered_df,
        aggregate(clustered_df, ["cluster_id"], case_count="count(*)"),
        ["cluster_id"],
    )
