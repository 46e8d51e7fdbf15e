"""Merge the cleaned legacy extracts into one row per claim and assign each claim an outcome."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from claimloom.functions.logic import (
    coalesce_by_priority,
    from_source,
    literal,
    null_safe_isin,
)
from claimloom.functions.text import is_null_or_empty
from claimloom.operators.buckets import KeyedTable, join_bucketed_lookups
from claimloom.operators.columns import prefix_columns, extend, project, union_by_name
from claimloom.operators.joins import null_safe_join, anti_join
from claimloom.plans.lookups import sheet
from claimloom.plans.vocabulary import CLAIM_KEY
from claimloom.sources.schemas import LEGACY_CLAIMS

# Maps each source priority order to the columns that are coalesced in that order.
SOURCE_PRIORITY = {
    ("open", "closed"): (
        "scheme_number",
        "scheme_name",
        "gender",
        "birth_date",
        "event_date",
        "notified_date",
        "cause",
    ),
    ("closed", "open"): ("sum_insured",),
    ("open", "old"): (
        "joined_date",
        "occupation_class",
        "hazardous",
        "waiting_period",
        "benefit_period",
        "benefit_end_date",
        "expected_closure_date",
        "indexation",
        "reopened",
    ),
    ("open",): ("run_date",),
    ("closed",): ("decision", "decision_date", "closed_reason", "finalised_date"),
    ("ledger",): ("first_paid", "last_paid", "processed_date", "multiple_payments"),
}

# The closed reason of a claim that should never have been opened.
SET_UP_IN_ERROR = "Set up in error"
# The mapped outcome for claims excluded from reporting.
EXCLUDED = "Exclude"
# Sentinel for a missing decision or closed reason in the outcome map and the classified claims.
NO_CODE = "NA"

OUTCOME_CODES = ("claim_type", "decision", "closed_reason")
MERGED_COLUMNS = [column for column in LEGACY_CLAIMS.names if column != "outcome"]


class CleanReports(NamedTuple):
    """The four cleaned extracts. Only ``open`` can have duplicate claims, and therefore skewed keys (``crowded``)."""

    open: DataFrame
    crowded: DataFrame | None
    old: KeyedTable
    closed: KeyedTable
    payments: KeyedTable

    def unpaid(self) -> "CleanReports":
        """Return a copy with an empty ledger, skipping by far the largest extract when payments are not needed."""
        return self._replace(
            payments=KeyedTable(self.payments.rows.limit(0), CLAIM_KEY)
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return each extract's DataFrame, keyed by name."""
        return {
            "open": self.open,
            "old": self.old.rows,
            "closed": self.closed.rows,
            "payments": self.payments.rows,
        }


def combine_open(open_claims: DataFrame, old_claims: DataFrame) -> DataFrame:
    """Union the open claims with those found only in historical reports, marking the latter 'Closed'."""
    old_only_df = anti_join(old_claims, open_claims, CLAIM_KEY)
    return union_by_name(
        [extend(open_claims, status="'Open'"), extend(old_only_df, status="'Closed'")]
    )


def join_sources(reports: CleanReports) -> DataFrame:
    """Join every open, historical or closed claim to each source. Keys found only in the ledger are excluded.

    The full set of claims is built first, then each source is joined as a lookup. Unlike a full outer join,
    this allows splitting on a hot key and preserves partitioning, so bucketed extracts are not shuffled.
    """
    open_df = prefix_columns(extend(reports.open, status="'Open'"), "open", CLAIM_KEY)
    old_only = reports.old.without(reports.open).renamed(partial(from_source, "open"))
    closed_only_keys = (
        reports.closed.without(reports.open).without(reports.old).keys_only()
    )
    sources = {"closed": reports.closed, "ledger": reports.payments, "old": reports.old}
    lookup_tables = [
        table.renamed(partial(from_source, source)) for source, table in sources.items()
    ]
    return join_bucketed_lookups(
        open_df, reports.crowded, [old_only, closed_only_keys], lookup_tables
    )


def merge_reports(reports: CleanReports) -> DataFrame:
    """Return one row per claim record, coalescing each field by source priority.

    The closed report and the ledger can both be missing payments, so the larger total is used.
    """
    column_exprs = {}
    for sources, columns in SOURCE_PRIORITY.items():
        column_exprs |= coalesce_by_priority(sources, columns)
    return project(
        join_sources(reports),
        MERGED_COLUMNS,
        name="coalesce(open__first_name || ', ' || coalesce(open__last_name, 'NA'), closed__customer_name)",
        amount_paid="greatest(closed__amount_paid, ledger__amount_paid)",
        status="coalesce(open__status, 'Closed')",
        **column_exprs,
    )


def with_mapped_outcome(claims: DataFrame, lookups: DataFrame) -> DataFrame:
    """Left join claims to the outcome map, giving one row per matching ``outcome``, or null if unmapped."""
    code_columns = ("decision", "closed_reason")
    outcomes_df = project(
        sheet(lookups, "outcome").filter("outcome IS NOT NULL"),
        [*OUTCOME_CODES, "outcome"],
        **{
            column: f"coalesce({column}, {literal(NO_CODE)})" for column in code_columns
        },
    )
    filled_df = extend(
        claims,
        **{
            column: f"if({is_null_or_empty(column)}, {literal(NO_CODE)}, {column})"
            for column in code_columns
        },
    )
    return null_safe_join(filled_df, outcomes_df, OUTCOME_CODES)


def classify(
    claims: DataFrame, lookups: DataFrame, drop_excluded: bool = False
) -> DataFrame:
    """Drop claims set up in error and assign a standard ``outcome`` to the rest.

    By default, unmapped claims are dropped and claims mapped to 'Exclude' are kept.
    With ``drop_excluded``, 'Exclude' claims are dropped and unmapped claims are kept.
    """
    outcome_filter = (
        f"NOT {null_safe_isin('outcome', [EXCLUDED])}"
        if drop_excluded
        else "outcome IS NOT NULL"
    )
    valid_df = claims.filter(
        f"NOT {null_safe_isin('closed_reason', [SET_UP_IN_ERROR])}"
    )
    return with_mapped_outcome(valid_df, lookups).filter(outcome_filter)
