"""Compare outcomes, exceptions and paid amounts between two runs."""

from pyspark.sql import DataFrame

from claimloom.functions.numbers import total
from claimloom.operators.columns import aggregate, extend, union_by_name
from claimloom.plans.quality.checking import messages


def extract_metric_items(checked: DataFrame, descoped: DataFrame) -> DataFrame:
    """Unpivot a run's output to one row per input row, ``measure`` and ``item``, keeping ``amount_paid``.

    The measures are a checked claim's 'outcome', its 'tender' and 'claims' exception messages, and the closed
    reason of a 'descoped' benefit. All three claim measures are extracted in a single scan.
    """
    map_args = f"'outcome', array(outcome), 'tender', {messages('tender_exceptions')}, 'claims', {messages()}"
    claim_measures = checked.selectExpr(
        "amount_paid", f"explode(map({map_args})) AS (measure, items)"
    )
    descoped_reasons = descoped.selectExpr(
        "'descoped' AS measure", "closed_reason AS item", "amount_paid"
    )
    return union_by_name(
        [
            claim_measures.selectExpr(
                "measure", "explode(items) AS item", "amount_paid"
            ),
            descoped_reasons,
        ]
    )


def compare_run_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row counts and paid totals per item of two ``extract_metric_items`` outputs; missing items get 0."""
    return aggregate(
        union_by_name([extend(before, edited="false"), extend(after, edited="true")]),
        ["measure", "item"],
        rows_before="count_if(NOT edited)",
        rows_after="count_if(edited)",
        paid_before=total("if(edited, NULL, amount_paid)"),
        paid_after=total("if(edited, amount_paid, NULL)"),
    )
