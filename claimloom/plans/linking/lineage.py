"""Trace each benefit's lineage to the combined table and how many times its payments are counted there."""

from pyspark.sql import DataFrame

from claimloom.functions.logic import case_when
from claimloom.functions.text import missing_as_null
from claimloom.operators.columns import (
    aggregate,
    extend,
    nullify_missing_strings,
    project,
    union_by_name,
)
from claimloom.operators.joins import skew_join, null_safe_join
from claimloom.plans.current.benefits import IS_GROUP
from claimloom.plans.current.rollups import CONTRIBUTION_KINDS, ROLLUP_GROUP_KEY
from claimloom.plans.current.system import CurrentSystem
from claimloom.plans.linking.key_map import BENEFIT_KEY, LINK_KEY
from claimloom.plans.vocabulary import CLAIM_KEY
from claimloom.sources.storage import materialize

LINEAGE_COLUMNS = (
    "benefit_id",
    "case_number",
    "fate",
    "amount_paid",
    "current_rows",
    "bound_rows",
)

_CONTRIBUTION_ID_COLUMNS = [f"{kind}_id" for kind in CONTRIBUTION_KINDS]


def trace_benefits(
    current: CurrentSystem, legacy_row_counts: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each benefit's lineage status (``fate``) and how many current and combined rows include its payments.

    ``legacy_row_counts`` holds the number of ``rows`` per legacy claim. Neither table is built: counts are propagated
    from each parent benefit to the contributions and additional benefits rolled up into it.
    """
    paid_df = materialize(current.paid_benefits())
    rollup_members_df = current.fold_members(paid_df, _CONTRIBUTION_ID_COLUMNS)
    row_counts_df = extend(
        current.with_row_counts(rollup_members_df),
        bound_id=missing_as_null("benefit_id"),
    )
    parents_df = extend(
        null_safe_join(
            row_counts_df, _count_merged_rows(legacy_row_counts, links), ["bound_id"]
        ),
        bound="rows * coalesce(merges, 1)",
    )
    parents_df = materialize(parents_df)
    group_counts_df = aggregate(
        parents_df.filter("takes > 0"),
        ROLLUP_GROUP_KEY,
        rows="sum(rows div takes)",
        bound="sum(bound div takes)",
    )
    explode_ids_expr = f"explode(array(benefit_id, {', '.join(_CONTRIBUTION_ID_COLUMNS)})) AS benefit_id"
    lineage_parts = [
        rollup_members_df.filter("NOT folded").selectExpr(explode_ids_expr),
        parents_df.selectExpr(explode_ids_expr, "rows", "bound"),
        parents_df.selectExpr("benefit_id", "merges IS NOT NULL AS merged"),
        null_safe_join(
            rollup_members_df.filter("folded"), group_counts_df, ROLLUP_GROUP_KEY
        ).select("benefit_id", "rows", "bound"),
    ]
    lineage_df = aggregate(
        union_by_name(lineage_parts).filter("benefit_id IS NOT NULL"),
        BENEFIT_KEY,
        current_rows="coalesce(sum(rows), 0)",
        bound_rows="sum(bound)",
        merged="bool_or(merged)",
    )
    status_rules = [
        (f"({IS_GROUP}) IS NOT TRUE", "not_group"),
        ("current_rows IS NULL", "lost_in_rollup"),
        ("current_rows = 0", "out_of_scope"),
        ("merged IS NULL", "folded"),
        (f"{missing_as_null('benefit_id')} IS NULL", "id_lost"),
        ("merged", "merged"),
    ]
    benefits_df = current.extracts["benefits"].join(
        paid_df.select("benefit_id", "amount_paid"), "benefit_id", "left"
    )
    return project(
        benefits_df.join(lineage_df, "benefit_id", "left"),
        LINEAGE_COLUMNS,
        fate=case_when(status_rules, "'current_only'"),
        current_rows="coalesce(current_rows, 0)",
        bound_rows="coalesce(bound_rows, 0)",
    )


def _count_merged_rows(legacy_row_counts: DataFrame, links: DataFrame) -> DataFrame:
    """Count the legacy rows merged with each ``bound_id``. Unlinked rows are counted under the null id."""
    linked_df = skew_join(
        nullify_missing_strings(legacy_row_counts),
        aggregate(links, LINK_KEY, copies="count(*)"),
        CLAIM_KEY,
    )
    return aggregate(
        linked_df, BENEFIT_KEY, merges="sum(rows * coalesce(copies, 1))"
    ).toDF("bound_id", "merges")
