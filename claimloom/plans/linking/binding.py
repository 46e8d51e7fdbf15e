"""Combine legacy and current claims into one table."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from claimloom.functions.logic import coalesce_by_priority, literal, recode
from claimloom.functions.numbers import sum_amounts
from claimloom.functions.text import missing_as_null
from claimloom.operators.columns import (
    prefix_columns,
    extend,
    nullify_missing_strings,
    project,
    union_by_name,
)
from claimloom.operators.joins import skew_join, semi_join, anti_join
from claimloom.plans.linking.key_map import BENEFIT_KEY
from claimloom.plans.vocabulary import CLAIM_KEY, DEATH_TYPES, NEEDS_INVESTIGATION
from claimloom.sources.schemas import COMBINED_CLAIMS
from claimloom.sources.statistics import KeyStatistics, materialize_with_statistics

# The current system has the latest values for a migrated claim, but the legacy system recorded its early history.
PREFER_CURRENT_COLUMNS = (
    "scheme_number",
    "scheme_name",
    "birth_date",
    "event_date",
    "waiting_period",
    "closed_reason",
    "cause",
)
PREFER_LEGACY_COLUMNS = ("notified_date", "decision_date", "gender")
LEGACY_ONLY_COLUMNS = (
    "name",
    "benefit_period",
    "benefit_end_date",
    "joined_date",
    "processed_date",
)

# Maps legacy outcome labels to standard ones. 'Open' is ambiguous: admitted and ongoing, or undecided.
OUTCOME_MAPPING = {
    "Admitted": "Admit",
    "Declined": "Decline",
    "Withdrawn": "Withdraw",
    "Open": NEEDS_INVESTIGATION,
    "Contradictory Outcome": NEEDS_INVESTIGATION,
}


@dataclass(frozen=True)
class Binding:
    """The legacy and current claims tables, and the cleaned links between them.

    Empty strings and 'NA' in either table are treated as null, so typed and CSV inputs give the same
    result. Passing ``current_statistics`` can avoid recounting the benefit ids.
    """

    legacy_claims: DataFrame
    current_claims: DataFrame
    links: DataFrame
    current_statistics: KeyStatistics | None = None

    @cached_property
    def _legacy(self) -> DataFrame:
        return nullify_missing_strings(self.legacy_claims)

    @cached_property
    def _current(self) -> DataFrame:
        return nullify_missing_strings(self.current_claims)

    @cached_property
    def _links(self) -> DataFrame:
        """The links, plus a null-id link per unlinked claim if ``without_id`` has rows, since joins are null-safe."""
        if self.without_id().isEmpty():
            return self.links
        unlinked_df = anti_join(
            self._legacy.selectExpr(*CLAIM_KEY).distinct(), self.links, CLAIM_KEY
        )
        return union_by_name([self.links, unlinked_df])

    def without_id(self) -> DataFrame:
        """Return the current rows whose benefit id is missing (null, empty or 'NA')."""
        return self.current_claims.filter(f"{missing_as_null('benefit_id')} IS NULL")

    def migrated(self, run_date: date | None) -> DataFrame:
        """Return every legacy claim, merged with each of its linked current rows.

        Links are joined to benefits first to avoid skew. Most legacy claims have no link, and would otherwise
        all be shuffled to one task on a null benefit id.
        """
        benefits_df = prefix_columns(self._current, "current", BENEFIT_KEY)
        linked_df = skew_join(
            self._links, benefits_df, BENEFIT_KEY, self.current_statistics
        )
        linked_df, key_stats = materialize_with_statistics(linked_df, CLAIM_KEY)
        prefer_legacy_exprs = coalesce_by_priority(
            ["legacy", "current"], PREFER_LEGACY_COLUMNS
        )
        return project(
            skew_join(
                prefix_columns(self._legacy, "legacy", CLAIM_KEY),
                linked_df,
                CLAIM_KEY,
                key_stats,
            ),
            COMBINED_CLAIMS.names,
            **coalesce_by_priority(["current", "legacy"], PREFER_CURRENT_COLUMNS),
            **coalesce_by_priority(["legacy"], LEGACY_ONLY_COLUMNS),
            **prefer_legacy_exprs,
            reported_date=prefer_legacy_exprs["notified_date"],
            outcome=recode(
                "coalesce(current__outcome, legacy__outcome)", OUTCOME_MAPPING
            ),
            waiting_units="coalesce(current__waiting_units, 'Days')",
            benefit_amount="coalesce(double(current__benefit_amount), legacy__sum_insured)",
            amount_paid=sum_amounts("legacy__amount_paid", "current__amount_paid"),
            first_paid="least(legacy__first_paid, current__first_paid)",
            last_paid="greatest(legacy__last_paid, current__last_paid)",
            closed_date="greatest(legacy__finalised_date, current__closed_date)",
            run_date=f"date({literal(run_date)})",
            legacy_claim_number="string(NULL)",
            rollup_notes="''",
        )

    def current_only(self) -> DataFrame:
        """Return the current claims whose benefit id is not in ``migrated``, using the same schema."""
        matched_links_df = semi_join(self._links, self._legacy, CLAIM_KEY)
        return project(
            anti_join(self._current, matched_links_df, BENEFIT_KEY),
            COMBINED_CLAIMS.names,
            member_number="string(NULL)",
            name="coalesce(first_name, 'na') || ',' || coalesce(last_name, 'na')",
            reported_date="notified_date",
            benefit_amount="double(benefit_amount)",
        )


def bind(migrated: DataFrame, current_only: DataFrame) -> DataFrame:
    """Union the migrated and current-only claims and standardise the death claim types."""
    return extend(
        migrated.unionByName(current_only), claim_type=recode("claim_type", DEATH_TYPES)
    )
