"""Stage 4: run data quality checks on claims and report the exceptions for claims staff and tenders."""

from datetime import date

from pyspark.sql import DataFrame

from claimloom.functions.logic import literal, null_safe_isin
from claimloom.operators.columns import extend, project
from claimloom.options import DEFAULT_RULES, RuleSettings
from claimloom.periods import DEFAULT_DATES
from claimloom.plans.quality.checking import add_exception_columns
from claimloom.plans.quality.rules import all_rules
from claimloom.plans.quality.summaries import ranked_messages
from claimloom.plans.vocabulary import NEEDS_INVESTIGATION, UNDER_ASSESSMENT
from claimloom.sources.tables import encode_partition_value, publish, write_table

CHECKED_OUTPUT = "checked_claims"

TENDER_COLUMNS = (
    "row_no",
    "scheme_number",
    "scheme_name",
    "member_number",
    "benefit_id",
    "gender",
    "birth_date",
    "claim_type",
    "event_date",
    "notified_date",
    "decision_date",
    "outcome",
    "cause",
    "benefit_period",
    "benefit_amount",
    "amount_paid",
    "tender_exceptions",
)


def run_quality_job(
    claims: DataFrame, output: str, rules: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Validate a combined claims table or a register against all quality rules.

    Writes ``checked_claims.parquet`` and ``.csv``, with a null ``reviewed_flag`` for claims staff to
    fill in, and ``exception_counts.csv``. Returns the stored table.
    """
    checked_claims = extend(
        add_exception_columns(claims, all_rules(rules)), reviewed_flag="string(NULL)"
    )
    return publish(
        checked_claims, output, CHECKED_OUTPUT, exception_counts=ranked_messages
    )


def run_tender_job(
    claims: DataFrame,
    output: str,
    end: date = DEFAULT_DATES.end,
    years: int = 5,
    rules: RuleSettings = DEFAULT_RULES,
) -> DataFrame:
    """Export each scheme's claims that are undecided or were decided no earlier than ``years`` years before ``end``.

    ``claims`` is a register or a combined claims table; the latter has no ``row_no``. Writes
    ``tender_claims.parquet`` partitioned by scheme (``scheme=<number>``) and returns the stored table.
    """
    is_undecided = null_safe_isin("outcome", [UNDER_ASSESSMENT, NEEDS_INVESTIGATION])
    cutoff = f"add_months({literal(end)}, {-12 * years})"
    recent_claims = add_exception_columns(claims, all_rules(rules)).filter(
        f"decision_date >= {cutoff} OR {is_undecided}"
    )
    columns = [
        name for name in TENDER_COLUMNS if name != "row_no" or name in claims.columns
    ]
    tender_claims = project(
        recent_claims,
        [*columns, "scheme"],
        scheme=encode_partition_value("scheme_number"),
    )
    return write_table(
        tender_claims, f"{output}/tender_claims.parquet", folder_per="scheme"
    ).drop("scheme")
