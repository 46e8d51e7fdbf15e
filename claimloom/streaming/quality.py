"""Streaming data quality checks for claims."""

from pyspark.sql import DataFrame

from claimloom.operators.columns import aggregate, extend, with_column_no_pushdown
from claimloom.options import DEFAULT_RULES, RuleSettings
from claimloom.plans.quality.checking import add_exception_columns
from claimloom.plans.quality.rules import all_rules
from claimloom.plans.quality.summaries import count_messages
from claimloom.sources.batches import BatchLog, UpsertTable
from claimloom.sources.schemas import BIGINT, DATE, TEXT, make_schema
from claimloom.streaming.runner import StreamJob

MONTHLY_COUNTS = make_schema(month_start=DATE, message=TEXT, cases=BIGINT)
_KEYS = ["month_start", "message"]


def _sum_monthly_counts(counts: DataFrame) -> DataFrame:
    return aggregate(counts, _KEYS, cases="sum(cases)")


def exception_counts(
    register: DataFrame, output: str, rules: RuleSettings = DEFAULT_RULES
) -> StreamJob:
    """Append flagged claims to ``for_review`` and maintain ``exception_counts`` per notification month.

    Counts are computed from the rows written for review, so the rules run once and both tables stay consistent.
    """
    spark = register.sparkSession
    checked_df = with_column_no_pushdown(
        add_exception_columns(register, all_rules(rules)),
        "_flagged",
        "claims_exceptions != ''",
    )
    flagged_df = checked_df.filter("_flagged").drop("_flagged")
    review_log = BatchLog(spark, f"{output}/for_review", flagged_df.schema)
    counts = UpsertTable(spark, f"{output}/exception_counts", MONTHLY_COUNTS, _KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = extend(
            review_log.append(batch_id, batch_df),
            month_start="trunc(notified_date, 'month')",
        )
        counts.merge(
            batch_id, count_messages(stored_df, "month_start"), _sum_monthly_counts
        )

    return StreamJob(flagged_df, "append", process_batch, counts.read, output)
