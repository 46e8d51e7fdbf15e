"""Use a manual mapping sheet to resolve external totals whose claim number matches multiple claims.

A link pairs an ``external_claim`` with a ``benefit_id``. It matches claims with that number that either are that
benefit or include it in their rollup. Claim rows, which fan out per rolled-up benefit and case detail, are not built.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from claimloom.functions.logic import case_when
from claimloom.functions.numbers import sum_amounts
from claimloom.operators.columns import aggregate, prefix_columns, extend, project
from claimloom.operators.joins import semi_join, anti_join, with_match_flag
from claimloom.plans.current.external import EXTERNAL_CLAIM_KEY
from claimloom.plans.current.rollups import ROLLUP_GROUP_KEY
from claimloom.plans.current.system import CurrentSystem
from claimloom.sources.storage import materialize

MANUAL_LINK_KEY = [*EXTERNAL_CLAIM_KEY, "benefit_id"]

# SQL function used to merge each of a claim's payment dates with that of its external total.
_DATE_MERGE_FUNCTIONS = {
    "first_paid": "least",
    "last_paid": "greatest",
    "processed_date": "greatest",
}
_LINKED_GROUP_KEY = [*EXTERNAL_CLAIM_KEY, *ROLLUP_GROUP_KEY]


@dataclass(frozen=True)
class ManualLinker:
    """Assigns external totals to the ``current`` system's claims using manual ``links``, which may have duplicates."""

    current: CurrentSystem
    links: DataFrame

    def claims(self) -> DataFrame:
        """Return one row per claim, with its external and manual payments and its external ``link_state``.

        The state is 'none' if there is no external total, and 'linked' if the total matches exactly one row. Otherwise
        it is 'unnamed' if the links match no claim and 'conflict' if they match several. If they match exactly one,
        that claim gets the total ('by_hand') and the others are marked 'elsewhere', so no total is counted twice.
        """
        joined = self._candidates.join(
            prefix_columns(self._totals, "total", EXTERNAL_CLAIM_KEY),
            EXTERNAL_CLAIM_KEY,
            "left",
        )
        state_sql = "if(total__state = 'by_hand' AND NOT hit, 'elsewhere', coalesce(total__state, 'none'))"
        linked_value_sql = (
            "if(link_state IN ('linked', 'by_hand'), total__{}, NULL)".format
        )
        return project(
            extend(joined, link_state=state_sql),
            [
                "benefit_id",
                "external_claim",
                "link_state",
                "external_paid",
                "sheet_paid",
                "amount_paid",
                *_DATE_MERGE_FUNCTIONS,
            ],
            external_paid=sum_amounts(linked_value_sql("amount_paid")),
            amount_paid=sum_amounts(linked_value_sql("amount_paid"), "sheet_paid"),
            **{
                name: f"{merge}({name}, {linked_value_sql(name)})"
                for name, merge in _DATE_MERGE_FUNCTIONS.items()
            },
        )

    def unattached_totals(self) -> DataFrame:
        """Return the totals not assigned to any claim, with the ``reason``: 'unmatched', 'unnamed' or 'conflict'."""
        return self._totals.filter(
            "state NOT IN ('linked', 'by_hand')"
        ).withColumnRenamed("state", "reason")

    def idle_links(self) -> DataFrame:
        """Return the distinct links that refer to an ambiguous total but match no claim."""
        applicable_links = semi_join(
            self._links,
            self._totals.filter("state NOT IN ('unmatched', 'linked')"),
            EXTERNAL_CLAIM_KEY,
        )
        rollup_matches = semi_join(
            self._folded_links, self._candidates.filter("takes > 0"), _LINKED_GROUP_KEY
        )
        return anti_join(
            applicable_links,
            rollup_matches.select(*MANUAL_LINK_KEY).union(
                self._candidates.select(*MANUAL_LINK_KEY)
            ),
            MANUAL_LINK_KEY,
        )

    @cached_property
    def _links(self) -> DataFrame:
        return materialize(
            self.links.select(*MANUAL_LINK_KEY)
            .filter("external_claim IS NOT NULL")
            .distinct()
        )

    @cached_property
    def _members(self) -> DataFrame:
        return self.current.fold_members(
            self.current.paid_benefits(),
            [*EXTERNAL_CLAIM_KEY, "sheet_paid", *_DATE_MERGE_FUNCTIONS],
        )

    @cached_property
    def _folded_links(self) -> DataFrame:
        """Links to a rolled-up benefit, with its rollup group key. Every core benefit in the group has a row for it."""
        return self._links.join(
            self._members.filter("folded").select("benefit_id", *ROLLUP_GROUP_KEY),
            "benefit_id",
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        with_direct_flag = with_match_flag(
            self.current.with_row_counts(self._members),
            self._links,
            MANUAL_LINK_KEY,
            "named",
        )
        flagged = with_match_flag(
            with_direct_flag, self._folded_links, _LINKED_GROUP_KEY, "group_named"
        )
        columns = [
            *MANUAL_LINK_KEY,
            *ROLLUP_GROUP_KEY,
            "takes",
            "rows",
            "hit",
            "sheet_paid",
            *_DATE_MERGE_FUNCTIONS,
        ]
        return materialize(
            project(flagged, columns, hit="named OR (takes > 0 AND group_named)")
        )

    @cached_property
    def _totals(self) -> DataFrame:
        totals = self.current.external_totals()
        match_counts = aggregate(
            self._candidates, EXTERNAL_CLAIM_KEY, rows="sum(rows)", hits="count_if(hit)"
        )
        states = [("rows IS NULL", "unmatched"), ("rows = 1", "linked")]
        states += [("hits = 0", "unnamed"), ("hits = 1", "by_hand")]
        classified = extend(
            totals.join(match_counts, EXTERNAL_CLAIM_KEY, "left"),
            state=case_when(states, "'conflict'"),
        )
        return materialize(classified.select(*totals.columns, "state"))
