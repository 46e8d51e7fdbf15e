"""Summaries of the claims-list exceptions of checked claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.logic import literal
from claimloom.functions.numbers import total
from claimloom.operators.columns import aggregate, extend
from claimloom.operators.ordering import with_global_row_number
from claimloom.operators.picking import top_n_per_key
from claimloom.plans.quality.checking import messages
from claimloom.plans.register import HAS_CLAIM_NUMBER
from claimloom.plans.vocabulary import REGISTER_KEY


def count_messages(checked: DataFrame, *keys: str) -> DataFrame:
    """Count the occurrences of each ``message`` as ``cases``, grouped by ``keys``."""
    exploded = checked.selectExpr(*keys, f"explode({messages()}) AS message")
    return aggregate(exploded, [*keys, "message"], cases="count(*)")


def ranked_messages(checked: DataFrame) -> DataFrame:
    """Return each message with its count and rank (``position``), most frequent first.

    Sender notes are free text, so message cardinality is unbounded.
    """
    ranked = with_global_row_number(
        count_messages(checked), [F.desc("cases"), "message"], "position"
    )
    return extend(ranked, position="int(position)").orderBy("position")


def build_scheme_scorecard(checked: DataFrame) -> DataFrame:
    """Return each scheme's share of clean claims, amount paid on flagged claims and most frequent message."""
    exploded = checked.selectExpr(
        "scheme_number",
        "amount_paid",
        "claims_exceptions != '' AS is_flagged",
        f"posexplode_outer({messages()}) AS (place, message)",
    )
    # Count each claim only on its first exploded row, so that a single pass counts both claims and messages.
    is_first_row = "coalesce(place, 0) = 0"
    message_stats = aggregate(
        exploded,
        ["scheme_number", "message"],
        claims=f"count_if({is_first_row})",
        flagged=f"count_if({is_first_row} AND is_flagged)",
        paid=f"sum(amount_paid) FILTER (WHERE {is_first_row} AND is_flagged)",
        findings="count(message)",
    )
    return aggregate(
        message_stats,
        ["scheme_number"],
        claims="sum(claims)",
        flagged="sum(flagged)",
        clean_share="sum(claims - flagged) / sum(claims)",
        flagged_paid=total("paid"),
        findings="sum(findings)",
        top_message="min_by(message, struct(-findings, message))",
    )


def summarize_corrections(checked: DataFrame) -> DataFrame:
    """Count resolved, introduced and remaining exceptions per message.

    Compares the first and last versions of each resubmitted claim.
    """
    claims = aggregate(
        checked.filter(HAS_CLAIM_NUMBER),
        REGISTER_KEY,
        versions="count(*)",
        first_list="min_by(claims_exceptions, row_no)",
        last_list="max_by(claims_exceptions, row_no)",
    )
    message_changes = (
        claims.filter("versions > 1")
        .selectExpr(
            f"{messages('first_list')} AS at_first",
            f"{messages('last_list')} AS at_last",
        )
        .selectExpr("*", "explode(array_union(at_first, at_last)) AS message")
        .selectExpr(
            "message",
            "array_contains(at_first, message) AS had",
            "array_contains(at_last, message) AS has",
        )
    )
    return aggregate(
        message_changes,
        ["message"],
        resolved="count_if(NOT has)",
        introduced="count_if(NOT had)",
        remaining="count_if(had AND has)",
    )


def sample_for_audit(
    checked: DataFrame, sample_size: int = 25, salt: str = "audit"
) -> DataFrame:
    """Sample up to ``sample_size`` rows per message by hash.

    The sample is deterministic for a given ``salt``, regardless of partitioning.
    """
    claim_messages = checked.selectExpr(
        "row_no",
        "member_number",
        "benefit_id",
        f"explode(array_distinct({messages()})) AS message",
    )
    hashed = extend(
        claim_messages,
        ticket=f"sha2(concat_ws('|', {literal(salt)}, message, string(row_no)), 256)",
    )
    sampled = top_n_per_key(hashed, ["message"], "ticket", sample_size, "draw")
    return sampled.join(
        aggregate(claim_messages, ["message"], population="count(*)"), "message"
    ).selectExpr(
        "message", "row_no", "draw", "population", "member_number", "benefit_id"
    )
