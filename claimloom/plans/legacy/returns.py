"""Apply corrections to legacy claims from the claims database and two regulator returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimloom.functions.logic import (
    coalesce_by_priority,
    case_when,
    from_source,
    literal,
    null_safe_isin,
    recode,
)
from claimloom.functions.text import contains_any, contains_any_ignore_case
from claimloom.operators.columns import (
    aggregate,
    prefix_columns,
    unpivot_fields,
    project,
)
from claimloom.operators.joins import skew_join_all, null_safe_join, semi_join
from claimloom.plans.vocabulary import CLAIM_KEY, DEATH_TYPES
from claimloom.sources.storage import materialize

# Rules mapping each source's status text to an outcome; the first matching rule applies. An
# undetermined claim may have been decided since, so that status maps to null. Sources are
# listed in ascending order of priority.
STATUS_OUTCOME_RULES = {
    "database": [
        (contains_any_ignore_case("status", "decline", "settle"), "Decline"),
        (contains_any_ignore_case("status", "withdra"), "Withdraw"),
        (contains_any_ignore_case("status", "undetermine"), None),
        (contains_any_ignore_case("status", "admit"), "Admit"),
    ],
    "regulator1": [("status = 'Undetermined'", None)],
    "regulator2": [
        (contains_any("status", "admitted (excluding"), "Admit"),
        (
            contains_any_ignore_case(
                "status",
                "contractual",
                "exclusion",
                "eligibility",
                "innocent",
                "fraud",
                "settlement",
                "gratia",
                "decline",
            ),
            "Decline",
        ),
        (contains_any_ignore_case("status", "withdraw"), "Withdraw"),
        (contains_any_ignore_case("status", "undetermined"), None),
    ],
}
SOURCES = tuple(STATUS_OUTCOME_RULES)

# Variant suffixes that the second regulator return appends to claim types.
TYPE_VARIANTS = ("-Any", "-Own", "-Other", "-Personal")

RETURN_COLUMNS = (
    "source",
    *CLAIM_KEY,
    "event_date",
    "notified_date",
    "decision_date",
    "status",
    "outcome",
    "amount_paid",
    "sum_insured",
)
CORRECTED_COLUMNS = (
    "event_date",
    "notified_date",
    "decision_date",
    "sum_insured",
    "outcome",
)


def standardise(returns: DataFrame) -> DataFrame:
    """Standardise outcomes and claim types, and null out amounts for which a source is unreliable."""
    outcome_rules = [
        (f"source = {literal(source)} AND {condition}", outcome)
        for source, source_rules in STATUS_OUTCOME_RULES.items()
        for condition, outcome in source_rules
    ]
    base_type_expr = recode(
        f"regexp_replace(claim_type, '{'|'.join(TYPE_VARIANTS)}', '')", DEATH_TYPES
    )
    return project(
        returns.filter(null_safe_isin("source", SOURCES)),
        RETURN_COLUMNS,
        claim_type=f"if(source = 'regulator2', {base_type_expr}, claim_type)",
        outcome=case_when(outcome_rules, otherwise="status"),
        amount_paid="if(source = 'database', NULL, amount_paid)",
        sum_insured="if(source = 'regulator2', NULL, sum_insured)",
    )


def apply_returns(claims: DataFrame, returns: DataFrame) -> DataFrame:
    """Apply corrections from the standardised ``returns`` to ``claims``.

    Each corrected field takes the highest-priority non-null value, and the amount paid can only increase.
    No claims are added or removed, but duplicate keys in a return produce duplicate rows.
    """
    source_dfs = [
        prefix_columns(returns.filter(f"source = {literal(source)}"), source, CLAIM_KEY)
        for source in SOURCES
    ]
    joined_df = skew_join_all(
        prefix_columns(claims, "own", CLAIM_KEY), source_dfs, CLAIM_KEY
    )
    source_priority = [*reversed(SOURCES), "own"]
    column_exprs = coalesce_by_priority(
        ["own"], (column for column in claims.columns if column not in CLAIM_KEY)
    )
    column_exprs |= coalesce_by_priority(source_priority, CORRECTED_COLUMNS)
    column_exprs["amount_paid"] = (
        f"greatest({', '.join(from_source(source, 'amount_paid') for source in source_priority)})"
    )
    return project(joined_df, claims.columns, **column_exprs)


def get_corrected_values(
    claims: DataFrame, returns: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null values per claim and field after ``apply_returns``, without building its output.

    A source with no nulls in a claim's field overrides lower-priority sources. Otherwise their values are kept too.
    """
    source_ranks = {source: rank for rank, source in enumerate(SOURCES, 1)}
    original_df = materialize(
        unpivot_fields(claims, [*CLAIM_KEY, "0 AS rank"], fields, "value")
    )
    corrected_fields = [field for field in fields if field in CORRECTED_COLUMNS]
    id_exprs = [*CLAIM_KEY, f"{recode('source', source_ranks, 'NULL')} AS rank"]
    corrections_df = materialize(
        unpivot_fields(
            semi_join(returns, original_df, CLAIM_KEY),
            id_exprs,
            corrected_fields,
            "value",
        ).distinct()
    )
    field_key = [*CLAIM_KEY, "field"]
    complete_sources_df = aggregate(
        corrections_df, [*field_key, "rank"], gaps="count_if(value IS NULL)"
    ).filter("gaps = 0")
    candidates_df = null_safe_join(
        original_df.unionByName(corrections_df),
        aggregate(complete_sources_df, field_key, hiding="max(rank)"),
        field_key,
    )
    return (
        candidates_df.filter("value IS NOT NULL AND rank >= coalesce(hiding, 0)")
        .select(*field_key, "value")
        .distinct()
    )


def count_corrected_rows(claims: DataFrame, returns: DataFrame) -> DataFrame:
    """Count the ``rows`` per claim after ``apply_returns``, without building its output."""
    fanout_expr = " * ".join(
        f"greatest(count_if(source = {literal(source)}), 1)" for source in SOURCES
    )
    claim_counts_df = aggregate(claims, CLAIM_KEY, rows="count(*)")
    joined_df = null_safe_join(
        claim_counts_df, aggregate(returns, CLAIM_KEY, repeats=fanout_expr), CLAIM_KEY
    )
    return joined_df.selectExpr(*CLAIM_KEY, "rows * coalesce(repeats, 1) AS rows")
