"""Clean and audit the manually maintained key map from migrated legacy claims to current benefits."""

from pyspark.sql import DataFrame

from claimloom.functions.logic import recode
from claimloom.operators.columns import aggregate, extend
from claimloom.operators.graph import resolve_chains, build_star_edges, with_cluster_id
from claimloom.operators.joins import null_safe_join, with_match_flag
from claimloom.plans.current.benefits import IS_GROUP
from claimloom.plans.vocabulary import CLAIM_KEY, INCOME

# Maps the key map's claim type codes to standard claim types.
TYPE_CODES = {"DTH": "Death with TI", "SC/IP": INCOME}

BENEFIT_KEY = ("benefit_id",)
LINK_KEY = (*CLAIM_KEY, *BENEFIT_KEY)


def clean_links(key_map: DataFrame) -> DataFrame:
    """Parse each key map row into member number, standard claim type and benefit id, preferring the new id."""
    member_expr, type_expr = (
        f"get(split(legacy_key, ','), {index})" for index in (0, 1)
    )
    return key_map.selectExpr(
        f"{member_expr} AS member_number",
        f"{recode(type_expr, TYPE_CODES)} AS claim_type",
        "coalesce(new_benefit_id, benefit_id) AS benefit_id",
    )


def filter_complete_links(links: DataFrame) -> DataFrame:
    """Return the distinct ``clean_links`` rows with a non-null member number, claim type and benefit id."""
    return links.dropna().distinct()


def audit_links(
    links: DataFrame, open_claims: DataFrame, benefits: DataFrame
) -> DataFrame:
    """Return each distinct link with its row count (``copies``), referential integrity flags and cardinalities."""
    audit_df = aggregate(links, LINK_KEY, copies="count(*)")
    complete_df = audit_df.dropna()
    audit_df = with_match_flag(
        audit_df, open_claims.dropna(subset=CLAIM_KEY), CLAIM_KEY, "claim_open"
    )
    audit_df = null_safe_join(
        audit_df,
        aggregate(complete_df, CLAIM_KEY, benefits_of_claim="count(*)"),
        CLAIM_KEY,
    )
    audit_df = with_match_flag(
        audit_df, benefits.filter(IS_GROUP), BENEFIT_KEY, "benefit_found"
    )
    audit_df = null_safe_join(
        audit_df,
        aggregate(complete_df, BENEFIT_KEY, claims_of_benefit="count(*)"),
        BENEFIT_KEY,
    )
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in LINK_KEY)
    cardinality_exprs = {
        column: f"if({is_complete}, {column}, NULL)"
        for column in ("benefits_of_claim", "claims_of_benefit")
    }
    return extend(audit_df, **cardinality_exprs).selectExpr(
        *LINK_KEY, "copies", "claim_open", "benefit_found", *cardinality_exprs
    )


def cluster_links(links: DataFrame) -> DataFrame:
    """Assign each complete link to its connected component, identified by the component's lowest benefit id."""
    complete_df = filter_complete_links(links)
    clustered_df = with_cluster_id(
        complete_df,
        "benefit_id",
        build_star_edges(complete_df, "benefit_id", CLAIM_KEY),
    )
    cluster_sizes_df = aggregate(
        clustered_df,
        ["cluster_id"],
        claim_count=f"count(DISTINCT {', '.join(CLAIM_KEY)})",
        benefit_count="count(DISTINCT benefit_id)",
    )
    return null_safe_join(clustered_df, cluster_sizes_df, ["cluster_id"])


def resolve_renumbered_ids(key_map: DataFrame) -> DataFrame:
    """Resolve each renumbered benefit id to its final id. If an id maps to several new ids, follow the highest."""
    renumbered_df = key_map.filter("benefit_id != new_benefit_id").selectExpr(
        "benefit_id AS node", "new_benefit_id"
    )
    return resolve_chains(
        aggregate(renumbered_df, ["node"], target="max(new_benefit_id)")
    ).selectExpr(
        "node AS benefit_id",
        "target AS final_id",
        "int(hops) AS hops",
        "target IS NULL AS in_loop",
    )
