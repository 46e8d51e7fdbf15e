"""Stage 2: build the current claims table and report exceptions to correct in the source system."""

from datetime import date

from pyspark.sql import DataFrame

from claimloom.functions.logic import literal
from claimloom.jobs.loads import write_rejected_lines
from claimloom.operators.skew import counting_once
from claimloom.options import DEFAULT_OPTIONS, StageOptions
from claimloom.periods import DEFAULT_DATES, EXTERNAL_DATES, ReportingDates
from claimloom.plans.current import review
from claimloom.plans.current.benefits import (
    flag_possible_duplicates,
    possible_duplicates_in_pieces,
)
from claimloom.plans.current.hand_links import ManualLinker
from claimloom.plans.current.payments import find_unmatched_sheet_lines
from claimloom.plans.current.system import CURRENT_TABLES, CurrentSystem
from claimloom.session import run_concurrently
from claimloom.sources.extracts import Extracts
from claimloom.sources.schemas import MERGED_BENEFITS, MANUAL_LINKS
from claimloom.sources.storage import scratch_scope
from claimloom.sources.tables import (
    publish,
    require_columns,
    write_csv,
    write_exceptions,
    write_table,
)

CURRENT_OUTPUT = "current_claims"
FOLDED_OUTPUT = "folded_benefits"
MANUALLY_LINKED_OUTPUT = "hand_linked_claims"
PAID_OUTPUT = "paid_totals"
REVIEW_OUTPUT = "claims_review"


class ReviewError(RuntimeError):
    """Raised when a review report cannot be written. The claims tables are unaffected."""


@counting_once()
def run_current_job(
    extracts: Extracts,
    output: str,
    dates: ReportingDates = DEFAULT_DATES,
    options: StageOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write the current claims and then the review reports to ``output``, and return the claims table."""
    claims = write_current_claims(extracts, output, dates, options)
    write_review_reports(extracts, output, output, dates)
    return claims


def write_current_claims(
    extracts: Extracts, output: str, dates: ReportingDates, options: StageOptions
) -> DataFrame:
    """Build the current claims table by rolling up Group benefits with their payments and case details.

    Writes ``current_claims.parquet`` and ``.csv``, ``paid_totals.parquet``, ``folded_benefits.parquet`` and both
    reports under ``exceptions``. Malformed CSV input lines go to ``rejected_lines``. If the benefits extract
    is a CSV, the run date is read from its footer. Returns the stored claims table.
    """
    extracts.check(CURRENT_TABLES)
    current = CurrentSystem(extracts, extracts.with_run_date(dates), options)

    def build_claims(paid_benefits: DataFrame) -> DataFrame:
        claims = current.claims(
            write_table(
                current.noted_folds(paid_benefits), f"{output}/{FOLDED_OUTPUT}.parquet"
            )
        )
        return current.externally_paid(claims) if options.external_payments else claims

    with scratch_scope():
        paid_benefits = current.paid_benefits(
            write_table(current.paid_totals(), f"{output}/{PAID_OUTPUT}.parquet")
        )
        stored_claims, *_ = run_concurrently(
            extracts.spark,
            lambda: publish(
                build_claims(paid_benefits), output, CURRENT_OUTPUT, ["benefit_id"]
            ),
            lambda: write_unmatched_payments(
                find_unmatched_sheet_lines(
                    extracts["payment_lines"], extracts["benefits"]
                ),
                output,
            ),
            lambda: write_descoped_benefits(
                current.descoped(paid_benefits), output, dates.end
            ),
            lambda: write_rejected_lines(
                extracts.rejected_lines(CURRENT_TABLES), output, CURRENT_OUTPUT
            ),
        )
    return stored_claims


@counting_once()
def write_review_reports(
    extracts: Extracts, claims_folder: str, output: str, dates: ReportingDates
) -> None:
    """Write the staff review reports for the claims built in ``claims_folder`` with the same ``dates``.

    Writes ``possible_duplicate_claims.csv`` and ``additional_review_list.csv``, plus ``duplicate_benefit_flags``
    and ``claims_review`` as Parquet and CSV. The first report splits an oversized group's cases into chunks, one
    row per ``piece``. If one report fails, the others are still written and a ``ReviewError`` is raised.
    """
    spark = extracts.spark
    current = CurrentSystem(extracts, dates)
    benefits = current.benefits()
    merged_benefits = spark.read.schema(MERGED_BENEFITS).parquet(
        f"{claims_folder}/{FOLDED_OUTPUT}.parquet"
    )

    def publish_flags_and_review() -> None:
        duplicate_flags = publish(
            flag_possible_duplicates(benefits), output, "duplicate_benefit_flags"
        )
        publish(
            review.break_down_amounts(
                current.reportable(merged_benefits), duplicate_flags
            ),
            output,
            REVIEW_OUTPUT,
        )

    try:
        with scratch_scope():
            run_concurrently(
                spark,
                publish_flags_and_review,
                lambda: write_csv(
                    possible_duplicates_in_pieces(benefits),
                    f"{output}/possible_duplicate_claims.csv",
                ),
                lambda: write_csv(
                    review.find_rollup_targets(merged_benefits),
                    f"{output}/additional_review_list.csv",
                ),
            )
    except Exception as error:
        raise ReviewError(
            f"a review report in {output} failed; the claims tables do not depend on it"
        ) from error


def run_claims_review_job(
    extracts: Extracts,
    output: str,
    dates: ReportingDates = DEFAULT_DATES,
    options: StageOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write only ``claims_review``, which holds each current claim's duplicate flag and amount breakdown."""
    extracts.check(CURRENT_TABLES)
    current = CurrentSystem(extracts, dates, options)
    with scratch_scope():
        report = review.break_down_amounts(
            current.reportable(current.noted_folds()),
            flag_possible_duplicates(current.benefits()),
        )
        return publish(report, output, REVIEW_OUTPUT)


def run_manual_link_job(
    extracts: Extracts,
    links: DataFrame,
    output: str,
    dates: ReportingDates = EXTERNAL_DATES,
    options: StageOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Fill in the claims' external payments using ``links``, a manual mapping of ``external_claim`` to ``benefit_id``.

    Writes ``hand_linked_claims.parquet`` and ``.csv`` and returns the stored table. Any unresolved records go to
    ``exceptions``: ``unattached_external_totals`` by reason, and ``idle_hand_links`` for links that match no claim.
    """
    require_columns("link sheet", links.schema, MANUAL_LINKS)
    extracts.check(CURRENT_TABLES)
    linker = ManualLinker(CurrentSystem(extracts, dates, options), links)
    with scratch_scope():
        claims = linker.claims()
        unmatched_totals = linker.unattached_totals()
        unmatched_links = linker.idle_links()
        stored_claims, *_ = run_concurrently(
            extracts.spark,
            lambda: publish(claims, output, MANUALLY_LINKED_OUTPUT),
            lambda: write_exceptions(
                unmatched_totals,
                f"{output}/exceptions/unattached_external_totals",
                fault="reason",
            ),
            lambda: write_exceptions(
                unmatched_links,
                f"{output}/exceptions/idle_hand_links",
                fault="'no_hit'",
            ),
        )
    return stored_claims


def write_unmatched_payments(lines: DataFrame, output: str) -> None:
    """Write any unmatched manually entered payments, partitioned by sheet."""
    write_exceptions(
        lines, f"{output}/exceptions/unmatched_sheet_payments", sheet="sheet_name"
    )


def write_descoped_benefits(benefits: DataFrame, output: str, end: date) -> None:
    """Write the descoped benefits that have payments, if there are any."""
    write_exceptions(
        benefits,
        f"{output}/exceptions/descoped_benefits_with_payment",
        as_at=literal(end.isoformat()),
    )
