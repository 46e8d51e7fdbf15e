"""Small, manually maintained lookup sheets: claim types, outcomes, scheme names and scheme lists."""

from pyspark.sql import DataFrame

from claimloom.functions.logic import literal
from claimloom.operators.joins import broadcast_if_small, null_safe_join
from claimloom.operators.picking import first_per_key


def sheet(lookups: DataFrame, sheet_name: str) -> DataFrame:
    """Return one lookup sheet, with a broadcast hint if it is small enough."""
    return broadcast_if_small(lookups.filter(f"sheet = {literal(sheet_name)}"))


def with_standard_type(
    rows: DataFrame, lookups: DataFrame, raw_column: str = "claim_type"
) -> DataFrame:
    """Replace ``raw_column`` with the standard ``claim_type``.

    Unmapped types become null, and duplicate lookup keys produce duplicate rows.
    """
    claim_types_df = sheet(lookups, "claim_type").selectExpr("raw_type", "claim_type")
    return null_safe_join(
        rows.withColumnRenamed(raw_column, "raw_type"), claim_types_df, ["raw_type"]
    ).drop("raw_type")


def with_scheme_name(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``scheme_name`` from the first lookup row for each scheme."""
    scheme_names_df = first_per_key(
        sheet(lookups, "scheme"), ["scheme_number"], "row_no"
    )
    return null_safe_join(
        rows,
        scheme_names_df.selectExpr("scheme_number", "scheme_name"),
        ["scheme_number"],
    )


def on_scheme_list(rows: DataFrame, lookups: DataFrame, list_name: str) -> DataFrame:
    """Filter to rows whose scheme is on the named list. An unknown list returns no rows."""
    scheme_list_df = sheet(lookups, "scheme_list").filter(
        f"list_name = {literal(list_name)}"
    )
    return null_safe_join(
        rows,
        scheme_list_df.selectExpr("scheme_number").dropna(),
        ["scheme_number"],
        "left_semi",
    )
