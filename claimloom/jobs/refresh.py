"""Run all four stages, from raw extracts to checked claims, with support for resuming an interrupted run."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimloom import __version__
from claimloom.jobs.bind import BOUND_OUTPUT, run_bind_job
from claimloom.jobs.current import (
    CURRENT_OUTPUT,
    write_current_claims,
    write_review_reports,
)
from claimloom.jobs.legacy import LEGACY_OUTPUT, run_legacy_job
from claimloom.jobs.quality import CHECKED_OUTPUT, run_quality_job
from claimloom.operators.skew import counting_once
from claimloom.options import DEFAULT_OPTIONS, StageOptions
from claimloom.periods import DEFAULT_DATES, ReportingDates
from claimloom.plans.current.system import CURRENT_TABLES
from claimloom.plans.legacy.system import LEGACY_TABLES
from claimloom.plans.linking.system import BOUND_TABLES
from claimloom.session import run_concurrently
from claimloom.sources.extracts import Extracts
from claimloom.sources.schemas import COMBINED_CLAIMS, CHECKED_CLAIMS
from claimloom.sources.storage import exists, fingerprint_files, touch
from claimloom.sources.tables import read_table

log = logging.getLogger(__name__)


class StageResult(NamedTuple):
    """A stage's output folder and success marker name (``seal``), which fingerprints its dependencies and outputs."""

    folder: str
    seal: str

    def table(self, name: str) -> str:
        """Return the path of one of the stage's tables."""
        return f"{self.folder}/{name}.parquet"


def run_refresh(
    extracts: Extracts,
    output: str,
    dates: ReportingDates = DEFAULT_DATES,
    options: StageOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Refresh the ``legacy``, ``current``, ``bind``, ``quality`` and ``review`` folders under ``output``.

    A stage is skipped if it already completed with the same parameters and input files, and its output files
    are unchanged. A restart therefore reuses completed stages, partial output is never read, and changing
    a date, option, list or extract reruns only the affected stages. No stage depends on the review
    reports: if they fail, the claims are still checked before the error is raised. Returns the checked claims.
    """
    checked_path = refresh_stages(extracts, output, dates, options)["quality"].table(
        CHECKED_OUTPUT
    )
    return read_table(extracts.spark, checked_path, CHECKED_CLAIMS)


@counting_once()
def refresh_stages(
    extracts: Extracts,
    output: str,
    dates: ReportingDates,
    options: StageOptions,
    other_runs: Sequence[str] = (),
) -> dict[str, StageResult]:
    """Refresh the stages as described in ``run_refresh`` and return the four results keyed by stage name.

    A stage that is up to date in one of the ``other_runs`` output folders is reused. Those folders are only read.
    """
    spark, rules = extracts.spark, options.rules
    extracts.check(BOUND_TABLES)
    dates, run_if_stale = extracts.with_run_date(dates), partial(
        _run_stage_if_stale, spark, [output, *other_runs]
    )

    def run_legacy_stage() -> StageResult:
        params = [
            dates.legacy_start,
            dates.legacy_end,
            options.drop_excluded,
            rules.of_stage("legacy"),
        ]
        job = partial(run_legacy_job, extracts, dates=dates, options=options)
        return run_if_stale(
            "legacy", [*params, extracts.fingerprint(LEGACY_TABLES)], job
        )

    def run_current_stage() -> StageResult:
        params = [
            options.external_payments,
            sorted(options.excluded_statuses),
            options.strip_sheet_ids,
        ]
        params += [dates.cutover, dates.end, dates.run_date, rules.of_stage("current")]
        job = partial(write_current_claims, extracts, dates=dates, options=options)
        return run_if_stale(
            "current", [*params, extracts.fingerprint(CURRENT_TABLES)], job
        )

    # The first two stages are independent, so they can run concurrently.
    fingerprint_links = partial(extracts.fingerprint, ["claim_links"])
    legacy, current, links_fingerprint = run_concurrently(
        spark, run_legacy_stage, run_current_stage, fingerprint_links
    )

    def run_bind_and_quality_stages() -> dict[str, StageResult]:
        input_paths = legacy.table(LEGACY_OUTPUT), current.table(CURRENT_OUTPUT)
        job = partial(
            run_bind_job,
            spark,
            *input_paths,
            extracts["claim_links"],
            run_date=dates.run_date,
        )
        combined = run_if_stale(
            "bind", [legacy.seal, current.seal, links_fingerprint], job
        )
        job = partial(
            run_quality_job,
            read_table(spark, combined.table(BOUND_OUTPUT), COMBINED_CLAIMS),
            rules=rules,
        )
        return {
            "bind": combined,
            "quality": run_if_stale(
                "quality", [combined.seal, rules.of_stage("quality")], job
            ),
        }

    job = partial(write_review_reports, extracts, current.folder, dates=dates)
    downstream, _ = run_concurrently(
        spark,
        run_bind_and_quality_stages,
        lambda: run_if_stale("review", [current.seal], job),
    )
    return {"legacy": legacy, "current": current, **downstream}


def _run_stage_if_stale(
    spark: SparkSession,
    outputs: Sequence[str],
    stage: str,
    depends_on: list[Any],
    job: Callable[[str], Any],
) -> StageResult:
    """Run ``job`` in the ``stage`` folder of ``outputs[0]``, unless any of ``outputs`` has a valid marker for it.

    The success marker is an empty file, written last, named after a hash of ``depends_on`` and the folder's files.
    """

    def fingerprint_stage(folder: str) -> StageResult:
        state = repr([__version__, depends_on, fingerprint_files(spark, [folder])])
        return StageResult(
            folder, f"_FINISHED-{hashlib.sha256(state.encode()).hexdigest()}"
        )

    folders = [f"{output}/{stage}" for output in outputs]
    for candidate in (
        fingerprint_stage(folder) for folder in folders if exists(spark, folder)
    ):
        if exists(spark, f"{candidate.folder}/{candidate.seal}"):
            log.info("Reusing %s", candidate.folder)
            return candidate
    log.info("Building %s", folders[0])
    job(folders[0])
    result = fingerprint_stage(folders[0])
    touch(spark, f"{result.folder}/{result.seal}")
    return result
