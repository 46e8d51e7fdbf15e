"""Orchestrate the legacy pipeline steps over a run's extracts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimloom.operators.buckets import KeyedTable
from claimloom.operators.skew import find_skewed_keys
from claimloom.options import DEFAULT_RULES, RuleSettings
from claimloom.periods import DEFAULT_DATES, ReportingDates
from claimloom.plans.legacy import cleaning, merging, returns
from claimloom.plans.lookups import on_scheme_list
from claimloom.plans.vocabulary import CLAIM_KEY
from claimloom.session import run_concurrently
from claimloom.sources.extracts import Extracts
from claimloom.sources.statistics import materialize_with_statistics

LEGACY_TABLES = (
    "open_claims",
    "closed_claims",
    "legacy_payments",
    "lookup_sheets",
    "claim_returns",
)


@dataclass(frozen=True)
class LegacySystem:
    """The legacy pipeline over ``extracts``. Each step reads only the tables it needs.

    If ``scheme_list`` is set, the extracts are filtered to its schemes first, so deduplication and
    aggregation consider only those schemes.
    """

    extracts: Extracts
    dates: ReportingDates = DEFAULT_DATES
    scheme_list: str | None = None
    rules: RuleSettings = DEFAULT_RULES

    @property
    def lookups(self) -> DataFrame:
        """The manually maintained lookup sheets."""
        return self.extracts["lookup_sheets"]

    def open(self) -> DataFrame:
        """Return the cleaned open-claims report."""
        return cleaning.clean_open(
            self._in_scope("open_claims"), self.lookups, self.dates, self.rules
        )

    def old(self) -> DataFrame:
        """Return the first record per claim from the historical open-claims reports."""
        return cleaning.clean_old(self._in_scope("open_claims"))

    def finalised(self) -> DataFrame:
        """Return the closed claims finalised in the period, before duplicates are removed."""
        return cleaning.filter_finalised_claims(
            self._in_scope("closed_claims"), self.lookups, self.dates
        )

    def closed(self) -> DataFrame:
        """Return the cleaned closed-claims report."""
        return cleaning.clean_closed(self.finalised())

    def ledger(self) -> DataFrame:
        """Return the cleaned ledger for the period, with one row per payment."""
        return cleaning.clean_ledger(
            self._in_scope("legacy_payments"), self.lookups, self.dates
        )

    def payments(self) -> DataFrame:
        """Aggregate the ledger to the total paid and payment period per claim."""
        return cleaning.consolidate_payments(self.ledger())

    def reports(self) -> merging.CleanReports:
        """Return all four cleaned extracts, materializing the three reports because merging reads them repeatedly."""
        old, closed, payments = (
            KeyedTable(df, CLAIM_KEY)
            for df in (self.old(), self.closed(), self.payments())
        )
        (open_df, key_stats), *materialized_tables = run_concurrently(
            self.extracts.spark,
            lambda: materialize_with_statistics(self.open(), CLAIM_KEY),
            old.stored,
            closed.stored,
        )
        return merging.CleanReports(
            open_df,
            find_skewed_keys(open_df, CLAIM_KEY, key_stats),
            *materialized_tables,
            payments
        )

    def returns(self) -> DataFrame:
        """Load and standardise the external returns."""
        return returns.standardise(self.extracts["claim_returns"])

    def classified(
        self, reports: merging.CleanReports | None = None, drop_excluded: bool = False
    ) -> DataFrame:
        """Return the merged claims with their outcomes, reusing the cleaned ``reports`` if provided."""
        return merging.classify(
            merging.merge_reports(reports or self.reports()),
            self.lookups,
            drop_excluded,
        )

    def claims(
        self, reports: merging.CleanReports | None = None, drop_excluded: bool = False
    ) -> DataFrame:
        """Build the final legacy claims table by applying the external returns to the ``classified`` claims."""
        return returns.apply_returns(
            self.classified(reports, drop_excluded), self.returns()
        )

    def _in_scope(self, table_name: str) -> DataFrame:
        df = self.extracts[table_name]
        return (
            df
            if self.scheme_list is None
            else on_scheme_list(df, self.lookups, self.scheme_list)
        )
