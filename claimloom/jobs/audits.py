"""Audit jobs for the bound table: restatement, rule impact analysis and benefit lineage."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from claimloom.jobs.bind import write_bound_claims
from claimloom.jobs.current import PAID_OUTPUT
from claimloom.jobs.quality import CHECKED_OUTPUT
from claimloom.jobs.refresh import refresh_stages
from claimloom.operators.skew import counting_once
from claimloom.options import DEFAULT_OPTIONS, RuleSettings, StageOptions
from claimloom.periods import DEFAULT_DATES, ReportingDates
from claimloom.plans.current.system import CurrentSystem
from claimloom.plans.legacy.returns import count_corrected_rows
from claimloom.plans.legacy.system import LegacySystem
from claimloom.plans.linking.comparisons import restated_claims
from claimloom.plans.linking.key_map import clean_links
from claimloom.plans.linking.lineage import trace_benefits
from claimloom.plans.linking.system import BOUND_TABLES
from claimloom.plans.quality.impact import compare_run_metrics, extract_metric_items
from claimloom.session import run_concurrently
from claimloom.sources.extracts import Extracts
from claimloom.sources.schemas import CHECKED_CLAIMS
from claimloom.sources.storage import scratch_scope, sharing_steps
from claimloom.sources.tables import (
    publish,
    read_table,
    write_csv,
    write_exceptions,
    write_table,
)

RunSettings = tuple[ReportingDates, StageOptions]


@counting_once()
def run_restatement_job(
    extracts: Extracts,
    output: str,
    before: RunSettings,
    after: RunSettings,
    list_name: str | None = None,
) -> DataFrame:
    """Build the bound table under two configurations, for a scheme list or all schemes, and diff it by claim.

    The runs write to the ``before`` and ``after`` directories and share only the cleaned legacy reports for which
    their settings match. Writes all claims to ``restatement.parquet`` and changed claims to ``changed_claims.csv``.
    Returns the restatement table.
    """
    extracts.check(BOUND_TABLES)
    runs = {f"{output}/before": before, f"{output}/after": after}
    build_tasks = (
        partial(write_bound_claims, extracts, list_name, run_dir, *settings)
        for run_dir, settings in runs.items()
    )
    with sharing_steps():
        restatement_df = write_table(
            restated_claims(*run_concurrently(extracts.spark, *build_tasks)),
            f"{output}/restatement.parquet",
        )
    write_csv(
        restatement_df.filter("NOT changed_columns <=> ''"),
        f"{output}/changed_claims.csv",
    )
    return restatement_df


@counting_once()
def run_rule_impact_job(
    extracts: Extracts,
    output: str,
    proposed: RuleSettings,
    dates: ReportingDates = DEFAULT_DATES,
    options: StageOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Report how outcomes, exceptions and amounts would change if ``proposed`` replaced ``options.rules``.

    Runs a full refresh into ``before``, then rebuilds the affected stages in ``after`` and reuses the rest
    read-only. Cleaning the ledger, the closed report and the older reports does not depend on the rules, so it
    runs once for both. Writes ``rule_impact.parquet`` and ``.csv``, and returns the Parquet table.
    """
    spark = extracts.spark
    before_dir = f"{output}/before"

    def compute_run_metrics(
        run_dir: str, run_options: StageOptions, *other_run_dirs: str
    ) -> DataFrame:
        stages = refresh_stages(extracts, run_dir, dates, run_options, other_run_dirs)
        current = CurrentSystem(extracts, dates, run_options)
        paid_df = current.paid_benefits(
            spark.read.parquet(stages["current"].table(PAID_OUTPUT))
        )
        checked_df = read_table(
            spark, stages["quality"].table(CHECKED_OUTPUT), CHECKED_CLAIMS
        )
        return extract_metric_items(checked_df, current.descoped(paid_df))

    extracts.check(BOUND_TABLES)
    with sharing_steps():
        metric_dfs = compute_run_metrics(before_dir, options), compute_run_metrics(
            f"{output}/after", replace(options, rules=proposed), before_dir
        )
    return publish(
        compare_run_metrics(*metric_dfs).orderBy("measure", "item"),
        output,
        "rule_impact",
    )


def run_lineage_job(
    extracts: Extracts,
    output: str,
    dates: ReportingDates = DEFAULT_DATES,
    options: StageOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Trace every benefit from the extract to the bound table.

    Writes and returns ``benefit_lineage.parquet``. Benefits that lose their ID, or whose paid amount is not
    counted exactly once, are written to ``exceptions/miscounted_benefits``, partitioned by their ``fate`` value.
    """
    extracts.check(BOUND_TABLES)
    legacy = LegacySystem(extracts, dates, rules=options.rules)
    current = CurrentSystem(extracts, dates, options)
    with scratch_scope():
        classified_df = legacy.classified(
            legacy.reports().unpaid(), options.drop_excluded
        )
        legacy_counts_df = count_corrected_rows(classified_df, legacy.returns())
        traced_df = trace_benefits(
            current, legacy_counts_df, clean_links(extracts["claim_links"])
        )
        lineage_df = write_table(traced_df, f"{output}/benefit_lineage.parquet")
    miscounted_df = lineage_df.filter(
        "fate = 'id_lost' OR (amount_paid != 0 AND bound_rows != 1)"
    )
    write_exceptions(
        miscounted_df, f"{output}/exceptions/miscounted_benefits", ending="fate"
    )
    return lineage_df
