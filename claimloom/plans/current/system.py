"""Current-system pipeline steps, bound to a run's extracts."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimloom.functions.logic import literal
from claimloom.functions.numbers import money
from claimloom.operators.columns import extend, project, repeat_rows
from claimloom.operators.joins import null_safe_join
from claimloom.options import DEFAULT_OPTIONS, StageOptions
from claimloom.periods import DEFAULT_DATES, ReportingDates
from claimloom.plans.current import cases, external, payments, rollups
from claimloom.plans.current.benefits import (
    with_outcome_as_at,
    clean_group_benefits,
    reportable,
)
from claimloom.sources.extracts import Extracts
from claimloom.sources.schemas import CURRENT_CLAIMS, DERIVED_BENEFITS, MERGED_BENEFITS
from claimloom.sources.storage import materialize

CURRENT_TABLES = (
    "benefits",
    "payment_lines",
    "payment_headers",
    "case_records",
    "lookup_sheets",
)

_SCOPE_COLUMNS = ("case_type", "case_status", "notified_date")


@dataclass(frozen=True)
class CurrentSystem:
    """The current-system pipeline over ``extracts``. Each step reads only the tables it needs."""

    extracts: Extracts
    dates: ReportingDates = DEFAULT_DATES
    options: StageOptions = DEFAULT_OPTIONS

    def benefits(self) -> DataFrame:
        """Return the Group benefits from the extract, typed and classified."""
        return clean_group_benefits(self.extracts["benefits"])

    def system_lines(self) -> DataFrame:
        """Return the system payment lines joined to their headers."""
        lines = self.extracts["payment_lines"]
        headers = self.extracts["payment_headers"]
        return payments.join_payment_headers(lines, headers, self.options.rules)

    def system_totals(self) -> DataFrame:
        """Total the valid system payments in the reporting period per benefit id."""
        return payments.system_totals(
            self.system_lines(), self.extracts["benefits"], self.dates
        )

    def external_totals(self) -> DataFrame:
        """Total the external system's payments per external claim number."""
        return payments.external_totals(self.extracts["payment_lines"], self.dates)

    def paid_totals(self) -> DataFrame:
        """Combine the system and sheet payments per benefit id."""
        sheet_lines = payments.clean_sheet_lines(
            self.extracts["payment_lines"], self.options.strip_sheet_ids
        )
        return payments.paid_totals(self.system_totals(), sheet_lines)

    def paid_benefits(self, totals: DataFrame | None = None) -> DataFrame:
        """Return ``benefits`` with their payments. Pass ``totals`` to reuse materialized ``paid_totals``."""
        return payments.with_paid_to_date(
            self.benefits(), self.paid_totals() if totals is None else totals
        )

    def descoped(self, paid_benefits: DataFrame) -> DataFrame:
        """Filter ``paid_benefits`` to descoped benefits with a positive amount paid."""
        return payments.find_paid_descoped_benefits(
            paid_benefits, self.options.excluded_statuses, self.options.rules
        )

    def unpaid_benefits(self) -> DataFrame:
        """Return ``benefits`` with zero paid. They roll up into the same rows without reading any payments."""
        return extend(self.benefits(), amount_paid=money("0"))

    def at_end(self, benefits: DataFrame) -> DataFrame:
        """Return ``benefits`` as at the end date, with their outcome."""
        return with_outcome_as_at(benefits, literal(self.dates.end), self.options.rules)

    def derived_benefits(self) -> DataFrame:
        """Return every Group benefit with its outcome, payments and case details, before any rollup."""
        return self._detailed(self.at_end(self.paid_benefits())).selectExpr(
            *DERIVED_BENEFITS.names
        )

    def with_contributions(self, paid_benefits: DataFrame) -> DataFrame:
        """Return ``paid_benefits`` as at the end date, with contributions rolled up."""
        return rollups.roll_up_contributions(
            rollups.with_case_aggregates(
                self.at_end(paid_benefits), self.options.rules, self.benefits()
            )
        )

    def folded(
        self, paid_benefits: DataFrame, extra_columns: Iterable[str] = ()
    ) -> DataFrame:
        """Return ``paid_benefits`` as at the end date, with contributions and additional benefits rolled up."""
        return rollups.roll_up_additional_benefits(
            self.with_contributions(paid_benefits), extra_columns
        )

    def noted(self, benefits: DataFrame) -> DataFrame:
        """Add notes on possible rollup errors to benefits that already have their case aggregates."""
        return rollups.with_rollup_notes(
            benefits, cases.find_fan_out_cases(self.extracts["case_records"])
        )

    def noted_folds(self, paid_benefits: DataFrame | None = None) -> DataFrame:
        """Return the rolled-up ``paid_benefits`` with their notes and amount components."""
        paid_benefits = self.paid_benefits() if paid_benefits is None else paid_benefits
        extra_columns = [
            *(name for name in MERGED_BENEFITS.names if name in paid_benefits.columns),
            *rollups.NOTE_INPUT_COLUMNS,
        ]
        return self.noted(self.folded(paid_benefits, extra_columns)).selectExpr(
            *MERGED_BENEFITS.names
        )

    def claims(self, rolled_up: DataFrame | None = None) -> DataFrame:
        """Build the final current claims table. Pass ``rolled_up`` to reuse materialized ``noted_folds``.

        The rollup runs before the reportable filter, since any benefit in the same case can contribute.
        """
        enriched = self._detailed(
            self.reportable(self.noted_folds() if rolled_up is None else rolled_up)
        )
        # Duplicate case details also fan out the additional benefit, and each copy of the core benefit matches them all.
        fanned_out = repeat_rows(enriched, "if(additional_id IS NULL, 1, copies)")
        return project(
            fanned_out, CURRENT_CLAIMS.names, run_date=literal(self.dates.run_date)
        )

    def fold_members(
        self, paid_benefits: DataFrame, extra_columns: Iterable[str]
    ) -> DataFrame:
        """Materialize ``with_contributions`` output with ``extra_columns`` and the columns ``with_row_counts`` needs."""
        return rollups.fold_members(
            self.with_contributions(paid_benefits),
            ["benefit_id", *_SCOPE_COLUMNS, *extra_columns],
        )

    def with_row_counts(self, members: DataFrame) -> DataFrame:
        """Return the ``fold_members`` in ``claims`` with their row count there as ``rows``, without building it."""
        retained = self.reportable(rollups.with_match_counts(members))
        with_copies = null_safe_join(
            retained,
            cases.find_fan_out_cases(self.extracts["case_records"]),
            cases.CASE_KEY,
        )
        return extend(
            with_copies,
            rows="coalesce(copies, 1) * greatest(takes * coalesce(copies, 1), 1)",
        )

    def reported_benefits(self) -> DataFrame:
        """Return one row per benefit in ``claims``, without payments or case details."""
        return self.reportable(
            self.with_contributions(self.unpaid_benefits()).filter("NOT folded")
        )

    def externally_paid(self, claims: DataFrame) -> DataFrame:
        """Return ``claims`` with the external system's payments and the fund's membership details."""
        paid_claims = external.with_external_payments(
            materialize(claims), self.external_totals()
        )
        return external.with_membership(
            paid_claims, cases.get_latest_memberships(self.extracts["case_records"])
        )

    def reportable(self, benefits: DataFrame) -> DataFrame:
        """Filter ``benefits`` to those that count as claims on the end date."""
        return reportable(benefits, literal(self.dates.end))

    def _detailed(self, benefits: DataFrame) -> DataFrame:
        return cases.with_case_details(
            benefits, self.extracts["case_records"], self.extracts["lookup_sheets"]
        )
