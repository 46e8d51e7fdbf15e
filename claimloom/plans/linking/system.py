"""Orchestrate the legacy and current pipelines over a run's extracts."""

from pyspark.sql import DataFrame

from claimloom.options import DEFAULT_OPTIONS, StageOptions
from claimloom.periods import DEFAULT_DATES, ReportingDates
from claimloom.plans.current.system import CURRENT_TABLES, CurrentSystem
from claimloom.plans.legacy.system import LEGACY_TABLES, LegacySystem
from claimloom.plans.linking.binding import Binding
from claimloom.plans.linking.key_map import BENEFIT_KEY, clean_links
from claimloom.session import run_concurrently
from claimloom.sources.extracts import Extracts
from claimloom.sources.statistics import KeyStatistics, materialize_with_statistics
from claimloom.sources.storage import materialize

BOUND_TABLES = tuple(dict.fromkeys([*LEGACY_TABLES, *CURRENT_TABLES, "claim_links"]))


def build_binding(
    extracts: Extracts,
    dates: ReportingDates = DEFAULT_DATES,
    options: StageOptions = DEFAULT_OPTIONS,
    scheme_list: str | None = None,
    paid_benefits: DataFrame | None = None,
) -> Binding:
    """Build both claims tables concurrently, ready to be combined. ``scheme_list`` filters only the legacy table.

    Pass ``paid_benefits`` to reuse precomputed current benefits with their payments.
    """
    extracts.check(BOUND_TABLES)
    legacy = LegacySystem(extracts, dates, scheme_list, options.rules)
    current = CurrentSystem(extracts, dates, options)

    def build_current_claims() -> tuple[DataFrame, KeyStatistics]:
        claims_df = current.claims(current.noted_folds(paid_benefits))
        return materialize_with_statistics(
            (
                current.externally_paid(claims_df)
                if options.external_payments
                else claims_df
            ),
            BENEFIT_KEY,
        )

    legacy_df, (current_df, key_stats) = run_concurrently(
        extracts.spark,
        lambda: materialize(legacy.claims(drop_excluded=options.drop_excluded)),
        build_current_claims,
    )
    return Binding(
        legacy_df, current_df, clean_links(extracts["claim_links"]), key_stats
    )
