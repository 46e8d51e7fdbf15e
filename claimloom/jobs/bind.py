"""Stage 3: combine legacy and current claims into one table, for all schemes or a named scheme list."""

import logging
from datetime import date
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs.current import write_descoped_benefits
from claimloom.operators.joins import semi_join
from claimloom.options import DEFAULT_OPTIONS, StageOptions
from claimloom.periods import DEFAULT_DATES, ReportingDates
from claimloom.plans.current.cases import CASE_KEY, get_policies
from claimloom.plans.current.system import CurrentSystem
from claimloom.plans.linking.binding import Binding, bind
from claimloom.plans.linking.key_map import BENEFIT_KEY, clean_links
from claimloom.plans.linking.system import BOUND_TABLES, build_binding
from claimloom.plans.lookups import on_scheme_list
from claimloom.plans.vocabulary import CLAIM_KEY
from claimloom.session import run_concurrently
from claimloom.sources.extracts import Extracts
from claimloom.sources.schemas import CLAIM_LINKS, CURRENT_CLAIMS, LEGACY_CLAIMS
from claimloom.sources.statistics import observe_row_count, materialize_with_statistics
from claimloom.sources.storage import materialize, scratch_scope
from claimloom.sources.tables import (
    publish,
    read_with_statistics,
    read_published,
    write_csv,
    write_exceptions,
)

BOUND_OUTPUT = "bound_claims"

log = logging.getLogger(__name__)


def run_bind_job(
    spark: SparkSession,
    legacy_table: str,
    current_table: str,
    key_map: str | DataFrame,
    output: str,
    run_date: date | None = None,
) -> DataFrame:
    """Combine the stored legacy and current claims using the key map.

    Writes ``bound_claims.parquet`` and ``.csv``, plus ``row_counts.csv``. More migrated rows than legacy
    rows indicates join fan-out from duplicate links. A benefit whose ID is empty or 'NA' is merged into every
    unlinked claim; these benefits are reported in ``exceptions/benefits_without_id``. Migrated rows are
    stamped with ``run_date``, which defaults to the run date of the current claims. Returns the stored table.

    Row counts need no extra scan: they come from input statistics or are observed during the write.
    """
    raw_links_df = (
        read_published(spark, key_map, CLAIM_LINKS)
        if isinstance(key_map, str)
        else key_map
    )
    with scratch_scope():
        (
            (legacy_df, legacy_stats),
            (current_df, current_stats),
            (links_df, link_stats),
        ) = run_concurrently(
            spark,
            lambda: read_with_statistics(spark, legacy_table, LEGACY_CLAIMS, CLAIM_KEY),
            lambda: read_with_statistics(
                spark, current_table, CURRENT_CLAIMS, BENEFIT_KEY
            ),
            lambda: materialize_with_statistics(clean_links(raw_links_df), BENEFIT_KEY),
        )
        binding = Binding(legacy_df, current_df, links_df, current_stats)
        migrated_df, get_migrated_count = observe_row_count(
            binding.migrated(
                run_date or current_df.selectExpr("max(run_date)").first()[0]
            )
        )
        current_only_df, get_current_only_count = observe_row_count(
            binding.current_only()
        )
        bound_df, _ = run_concurrently(
            spark,
            lambda: publish(bind(migrated_df, current_only_df), output, BOUND_OUTPUT),
            lambda: _write_missing_id_exceptions(binding, output),
        )
    counts = {
        "legacy": legacy_stats.rows,
        "current": current_stats.rows,
        "link": link_stats.rows,
    }
    counts |= {
        "current_only": get_current_only_count(),
        "bound": get_migrated_count() + get_current_only_count(),
        "migrated": get_migrated_count(),
    }
    log.info("Rows before and after linking: %s", counts)
    select_list = ", ".join(
        f"{count}L AS {name}_rows" for name, count in counts.items()
    )
    write_csv(spark.sql(f"SELECT {select_list}"), f"{output}/row_counts.csv")
    return bound_df


def run_scheme_list_job(
    extracts: Extracts,
    list_name: str,
    output: str,
    dates: ReportingDates = DEFAULT_DATES,
    options: StageOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the bound table for one scheme list, e.g. for a trustee request or a tender.

    Calls ``write_bound_claims`` with the ``list=<name>`` subdirectory of ``output`` and returns the table.
    """
    return write_bound_claims(
        extracts,
        list_name,
        f"{output}/list={quote(list_name, safe='')}",
        dates,
        options,
    )


def write_bound_claims(
    extracts: Extracts,
    list_name: str | None,
    output: str,
    dates: ReportingDates,
    options: StageOptions,
) -> DataFrame:
    """Build the bound table directly from the extracts, for a scheme list or all schemes if ``list_name`` is None.

    Current claims are built for all schemes, so a listed legacy claim still matches a benefit that has moved to
    another scheme. Writes ``bound_claims.parquet`` and ``.csv``, and reports the listed schemes' descoped benefits
    (those that should have no payments) under ``exceptions``. Returns the stored table.
    """
    extracts.check(BOUND_TABLES)
    dates = extracts.with_run_date(dates)
    current = CurrentSystem(extracts, dates, options)
    with scratch_scope():
        paid_df = current.paid_benefits(materialize(current.paid_totals()))
        binding = build_binding(extracts, dates, options, list_name, paid_df)
        current_only_df, descoped_df = binding.current_only(), current.descoped(paid_df)
        if list_name is not None:
            filter_to_scheme_list = partial(
                on_scheme_list, lookups=extracts["lookup_sheets"], list_name=list_name
            )
            current_only_df = filter_to_scheme_list(current_only_df)
            descoped_df = semi_join(
                descoped_df,
                filter_to_scheme_list(get_policies(extracts["case_records"])),
                CASE_KEY,
            )
        bound_df, _ = run_concurrently(
            extracts.spark,
            lambda: publish(
                bind(binding.migrated(dates.run_date), current_only_df),
                output,
                BOUND_OUTPUT,
            ),
            lambda: write_descoped_benefits(descoped_df, output, dates.end),
        )
    return bound_df


def _write_missing_id_exceptions(binding: Binding, output: str) -> None:
    missing_id_df = binding.without_id().select(
        "benefit_id", "case_number", "policy_number", "benefit_name", "amount_paid"
    )
    write_exceptions(
        missing_id_df, f"{output}/exceptions/benefits_without_id", fault="'missing_id'"
    )
