"""Specifications of the CSV reports that the source systems deliver."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from claimloom.sources.schemas import (
    DATE,
    EXTRACT_SCHEMAS,
    OPTIONAL_COLUMNS,
    make_schema,
    get_column_types,
)

# Number of footer lines in exports from the current system. The second-to-last line contains the run date.
FOOTER_LINES = 5


@dataclass(frozen=True)
class ReportSpec:
    """The file layout and target table of a report.

    Attributes:
        table: the extract table that the report is loaded into.
        columns: the columns of that table that the report provides.
        tag: the value of the table's tag column for this report's rows.
        preamble: the number of physical lines before the header.
        footer: whether the files end in a footer.
        by_position: whether columns are matched by position, because the header names vary.
    """

    table: str
    columns: tuple[str, ...]
    tag: Mapping[str, str] = field(default_factory=dict)
    preamble: int = 0
    footer: bool = False
    by_position: bool = False

    @property
    def schema(self) -> StructType:
        """The report's schema, using the column types of its extract table."""
        column_types = get_column_types(EXTRACT_SCHEMAS[self.table])
        return make_schema(**{name: column_types[name] for name in self.columns})

    @property
    def dated_schema(self) -> StructType:
        """The report's schema with every ``*_date`` column typed as a date."""
        column_types = get_column_types(self.schema)
        return make_schema(
            **{
                name: DATE if name.endswith("_date") else column_types[name]
                for name in self.columns
            }
        )

    @property
    def needed_columns(self) -> list[str]:
        """The report's required columns."""
        optional_columns = ("sheet_name", *OPTIONAL_COLUMNS.get(self.table, ()))
        return [name for name in self.columns if name not in optional_columns]


def _columns_except(table: str, *excluded: str) -> tuple[str, ...]:
    return tuple(
        name
        for name in EXTRACT_SCHEMAS[table].names
        if name not in ("row_no", *excluded)
    )


# Reports that are delivered together, each in a directory named after the report.
DELIVERED_REPORTS = {
    "open": ReportSpec(
        "open_claims",
        _columns_except("open_claims", "layout"),
        {"layout": "current"},
        preamble=3,
    ),
    "closed": ReportSpec("closed_claims", _columns_except("closed_claims"), preamble=4),
    "payments": ReportSpec(
        "legacy_payments", _columns_except("legacy_payments"), preamble=7
    ),
    "benefits": ReportSpec("benefits", _columns_except("benefits"), footer=True),
    "claimants": ReportSpec(
        "case_records",
        (
            "case_number",
            "salutation",
            "first_name",
            "middle_name",
            "last_name",
            "birth_date",
            "gender",
        ),
        {"kind": "claimant"},
        footer=True,
        by_position=True,
    ),
    "diagnosis": ReportSpec(
        "case_records",
        (
            "case_number",
            "diagnosis_type",
            "start_date",
            "created_date",
            "medical_code",
            "medical_description",
        ),
        {"kind": "diagnosis"},
    ),
}

# All reports that a job can read from CSV instead of from a stored table.
REPORTS = {
    **DELIVERED_REPORTS,
    "old_open": ReportSpec(
        "open_claims",
        _columns_except("open_claims", "layout", "tpd_sum", "run_date"),
        {"layout": "old"},
    ),
    "regulator1": ReportSpec(
        "claim_returns",
        _columns_except("claim_returns", "source"),
        {"source": "regulator1"},
    ),
    "regulator2": ReportSpec(
        "claim_returns",
        _columns_except("claim_returns", "source"),
        {"source": "regulator2"},
    ),
    "policies": ReportSpec(
        "case_records",
        (
            "case_number",
            "policy_number",
            "scheme_number",
            "fund_member",
            "legacy_claim_number",
            "joined_date",
        ),
        {"kind": "policy"},
        footer=True,
        by_position=True,
    ),
    "membership": ReportSpec(
        "case_records",
        ("policy_number", "birth_date", "gender", "joined_date", "occupation_class"),
        {"kind": "membership"},
    ),
    "payment_headers": ReportSpec(
        "payment_headers", _columns_except("payment_headers"), footer=True
    ),
    "system_payments": ReportSpec(
        "payment_lines",
        (
            "payment_name",
            "benefit_id",
            "start_date",
            "end_date",
            "processed_date",
            "amount",
        ),
        {"source": "system"},
        footer=True,
    ),
    "sheet_payments": ReportSpec(
        "payment_lines",
        ("sheet_name", "benefit_id", "start_date", "end_date", "amount"),
        {"source": "sheet"},
    ),
    "external_payments": ReportSpec(
        "payment_lines",
        (
            "external_claim",
            "status",
            "start_date",
            "end_date",
            "processed_date",
            "amount",
            "tax",
        ),
        {"source": "external"},
    ),
    "claim_types": ReportSpec(
        "lookup_sheets", ("raw_type", "claim_type"), {"sheet": "claim_type"}
    ),
    "outcomes": ReportSpec(
        "lookup_sheets",
        ("claim_type", "decision", "closed_reason", "outcome"),
        {"sheet": "outcome"},
    ),
    "schemes": ReportSpec(
        "lookup_sheets",
        ("scheme_number", "scheme_name"),
        {"sheet": "scheme"},
        footer=True,
    ),
    "scheme_lists": ReportSpec(
        "lookup_sheets", ("list_name", "scheme_number"), {"sheet": "scheme_list"}
    ),
    "key_map": ReportSpec("claim_links", _columns_except("claim_links")),
}
