"""Stage 1: build the legacy claims table."""

from functools import partial

from pyspark.sql import DataFrame

from claimloom.jobs.loads import write_rejected_lines
from claimloom.operators.buckets import KeyedTable
from claimloom.options import DEFAULT_OPTIONS, StageOptions
from claimloom.periods import DEFAULT_DATES, ReportingDates
from claimloom.plans.legacy.system import LEGACY_TABLES, LegacySystem
from claimloom.plans.vocabulary import CLAIM_KEY
from claimloom.session import run_concurrently
from claimloom.sources.extracts import Extracts
from claimloom.sources.storage import scratch_scope
from claimloom.sources.tables import publish, write_csv

LEGACY_OUTPUT = "legacy_claims"


def run_legacy_job(
    extracts: Extracts,
    output: str,
    dates: ReportingDates = DEFAULT_DATES,
    options: StageOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the legacy claims table from the reports and the ledger, with corrections from the external returns.

    Writes ``legacy_claims.parquet`` and ``.csv``, and the four cleaned extracts as ``clean_<name>.csv``.
    Malformed CSV input lines go to ``rejected_lines``. Returns the stored table.
    """
    spark = extracts.spark
    extracts.check(LEGACY_TABLES)
    legacy = LegacySystem(extracts, dates, rules=options.rules)
    with scratch_scope():
        cleaned_reports, payments = run_concurrently(
            spark, legacy.reports, KeyedTable(legacy.payments(), CLAIM_KEY).stored
        )
        reports = cleaned_reports._replace(payments=payments)
        claims, *_ = run_concurrently(
            spark,
            lambda: publish(
                legacy.claims(reports, options.drop_excluded),
                output,
                LEGACY_OUTPUT,
                CLAIM_KEY,
            ),
            lambda: write_rejected_lines(
                extracts.rejected_lines(LEGACY_TABLES), output, LEGACY_OUTPUT
            ),
            *(
                partial(write_csv, df, f"{output}/clean_{name}.csv")
                for name, df in reports.tables().items()
            ),
        )
    return claims
