"""Declared schemas of the extracts and of the intermediate tables passed between jobs.

Extracts with similar schemas share a table, in which a tag column (``sheet``, ``layout``, ``source`` or
``kind``) identifies the extract. ``row_no`` is unique within a table and increases in delivery order.
Most extracts store dates as the raw source strings.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DATE = DateType()
MONEY = DecimalType(18, 2)
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping from column name to data type for ``schema``."""
    return {field.name: field.dataType for field in schema}


LOOKUP_SHEETS = make_schema(
    row_no=BIGINT,
    sheet=TEXT,
    raw_type=TEXT,
    claim_type=TEXT,
    decision=TEXT,
    closed_reason=TEXT,
    outcome=TEXT,
    scheme_number=TEXT,
    scheme_name=TEXT,
    list_name=TEXT,
)

OPEN_CLAIMS = make_schema(
    row_no=BIGINT,
    layout=TEXT,
    scheme_number=TEXT,
    scheme_name=TEXT,
    member_number=TEXT,
    claim_type=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    birth_date=TEXT,
    gender=TEXT,
    joined_date=TEXT,
    occupation_class=TEXT,
    hazardous=TEXT,
    event_date=TEXT,
    waiting_period=INT,
    benefit_period=TEXT,
    benefit_end_date=TEXT,
    expected_closure_date=TEXT,
    income_sum=MONEY,
    death_sum=MONEY,
    tpd_sum=MONEY,
    trauma_sum=MONEY,
    cause=TEXT,
    notified_date=TEXT,
    indexation=TEXT,
    reopened=TEXT,
    run_date=TEXT,
)

CLOSED_CLAIMS = make_schema(
    row_no=BIGINT,
    scheme_number=TEXT,
    scheme_name=TEXT,
    member_number=TEXT,
    customer_name=TEXT,
    claim_type=TEXT,
    gender=TEXT,
    birth_date=TEXT,
    event_date=TEXT,
    notified_date=TEXT,
    decision_date=TEXT,
    finalised_date=TEXT,
    insured_amount=MONEY,
    amount_paid=MONEY,
    cause=TEXT,
    closed_reason=TEXT,
    decision=TEXT,
    product=TEXT,
    pay_source=TEXT,
)

LEGACY_PAYMENTS = make_schema(
    row_no=BIGINT,
    scheme_number=TEXT,
    member_number=TEXT,
    payment_type=TEXT,
    gross_amount=MONEY,
    processed_date=TEXT,
    start_date=TEXT,
    end_date=TEXT,
)

CLAIM_RETURNS = make_schema(
    member_number=TEXT,
    source=TEXT,
    claim_type=TEXT,
    event_date=DATE,
    notified_date=DATE,
    decision_date=DATE,
    status=TEXT,
    amount_paid=MONEY,
    sum_insured=MONEY,
)

BENEFITS = make_schema(
    row_no=BIGINT,
    benefit_id=TEXT,
    business_type=TEXT,
    case_number=TEXT,
    policy_number=TEXT,
    benefit_name=TEXT,
    category=TEXT,
    status=TEXT,
    closed_reason=TEXT,
    closed_category=TEXT,
    benefit_amount=MONEY,
    sum_insured=MONEY,
    decision_date=TEXT,
    notified_date=TEXT,
    event_date=TEXT,
    created_date=TEXT,
    benefit_end_date=TEXT,
    closed_date=TEXT,
    benefit_period=TEXT,
    waiting_period=INT,
    waiting_units=TEXT,
    case_type=TEXT,
    case_status=TEXT,
    external_claim=TEXT,
)

CASE_RECORDS = make_schema(
    row_no=BIGINT,
    kind=TEXT,
    case_number=TEXT,
    policy_number=TEXT,
    salutation=TEXT,
    first_name=TEXT,
    middle_name=TEXT,
    last_name=TEXT,
    birth_date=TEXT,
    gender=TEXT,
    scheme_number=TEXT,
    fund_member=TEXT,
    legacy_claim_number=TEXT,
    joined_date=TEXT,
    diagnosis_type=TEXT,
    start_date=TEXT,
    created_date=TEXT,
    medical_code=TEXT,
    medical_description=TEXT,
    occupation_class=TEXT,
)

PAYMENT_HEADERS = make_schema(
    payment_name=TEXT,
    status=TEXT,
    processed_date=TEXT,
    paid_start=TEXT,
    paid_through=TEXT,
    from_date=TEXT,
    to_date=TEXT,
    created_date=TEXT,
)

PAYMENT_LINES = make_schema(
    row_no=BIGINT,
    source=TEXT,
    sheet_name=TEXT,
    payment_name=TEXT,
    benefit_id=TEXT,
    external_claim=TEXT,
    status=TEXT,
    start_date=TEXT,
    end_date=TEXT,
    processed_date=TEXT,
    amount=MONEY,
    tax=MONEY,
)

CLAIM_LINKS = make_schema(legacy_key=TEXT, benefit_id=TEXT, new_benefit_id=TEXT)

MANUAL_LINKS = make_schema(external_claim=TEXT, benefit_id=TEXT)

# Schema of a manually maintained workbook of sheet or external payments.
WORKBOOK_PAYMENTS = make_schema(
    row_no=BIGINT,
    sheet_name=TEXT,
    benefit_id=TEXT,
    external_claim=TEXT,
    status=TEXT,
    start_date=DATE,
    end_date=DATE,
    processed_date=DATE,
    amount=MONEY,
    tax=MONEY,
)

REPORT_LINES = make_schema(file_name=TEXT, line_no=BIGINT, line=TEXT)

REJECTED_LINES = make_schema(file_name=TEXT, line_no=BIGINT, reason=TEXT, line=TEXT)

DATABASE_CLAIMS = make_schema(
    member_number=TEXT,
    claim_type=TEXT,
    event_date=DATE,
    notified_date=DATE,
    decision_date=DATE,
    status=TEXT,
    sum_insured=MONEY,
)

LEGACY_CLAIMS = make_schema(
    member_number=TEXT,
    claim_type=TEXT,
    scheme_number=TEXT,
    scheme_name=TEXT,
    name=TEXT,
    gender=TEXT,
    birth_date=DATE,
    joined_date=DATE,
    occupation_class=TEXT,
    hazardous=TEXT,
    event_date=DATE,
    notified_date=DATE,
    decision_date=DATE,
    finalised_date=DATE,
    waiting_period=INT,
    benefit_period=TEXT,
    benefit_end_date=DATE,
    expected_closure_date=DATE,
    indexation=TEXT,
    reopened=TEXT,
    cause=TEXT,
    decision=TEXT,
    closed_reason=TEXT,
    sum_insured=DOUBLE,
    amount_paid=MONEY,
    first_paid=DATE,
    last_paid=DATE,
    processed_date=DATE,
    multiple_payments=BOOLEAN,
    run_date=DATE,
    status=TEXT,
    outcome=TEXT,
)

DERIVED_BENEFITS = make_schema(
    benefit_id=TEXT,
    case_number=TEXT,
    policy_number=TEXT,
    external_claim=TEXT,
    benefit_name=TEXT,
    case_type=TEXT,
    case_status=TEXT,
    claim_type=TEXT,
    open_status=TEXT,
    status=TEXT,
    outcome=TEXT,
    closed_reason=TEXT,
    closed_category=TEXT,
    event_date=DATE,
    notified_date=DATE,
    decision_date=DATE,
    closed_date=DATE,
    benefit_end_date=DATE,
    benefit_period=TEXT,
    waiting_period=INT,
    waiting_units=TEXT,
    benefit_amount=MONEY,
    sum_insured=MONEY,
    amount_paid=MONEY,
    sheet_paid=MONEY,
    first_paid=DATE,
    last_paid=DATE,
    processed_date=DATE,
    first_name=TEXT,
    last_name=TEXT,
    birth_date=DATE,
    gender=TEXT,
    scheme_number=TEXT,
    scheme_name=TEXT,
    legacy_claim_number=TEXT,
    joined_date=DATE,
    cause=TEXT,
)

CURRENT_CLAIMS = make_schema(
    **get_column_types(DERIVED_BENEFITS),
    additional_id=TEXT,
    rollup_notes=TEXT,
    run_date=DATE
)

# Rolled-up benefits with a breakdown of each amount, before the case details join fans each out to ``copies`` rows.
MERGED_BENEFITS = make_schema(
    benefit_id=TEXT,
    additional_id=TEXT,
    case_number=TEXT,
    policy_number=TEXT,
    external_claim=TEXT,
    benefit_name=TEXT,
    category=TEXT,
    case_type=TEXT,
    case_status=TEXT,
    claim_type=TEXT,
    open_status=TEXT,
    status=TEXT,
    outcome=TEXT,
    closed_reason=TEXT,
    closed_category=TEXT,
    event_date=DATE,
    notified_date=DATE,
    decision_date=DATE,
    closed_date=DATE,
    benefit_end_date=DATE,
    benefit_period=TEXT,
    waiting_period=INT,
    waiting_units=TEXT,
    benefit_amount=MONEY,
    own_benefit_amount=MONEY,
    additional_benefit_amount=MONEY,
    sum_insured=MONEY,
    own_sum_insured=MONEY,
    additional_sum_insured=MONEY,
    amount_paid=MONEY,
    own_amount_paid=MONEY,
    additional_amount_paid=MONEY,
    sheet_paid=MONEY,
    first_paid=DATE,
    last_paid=DATE,
    processed_date=DATE,
    rollup_notes=TEXT,
    copies=BIGINT,
)

COMBINED_CLAIMS = make_schema(
    scheme_number=TEXT,
    scheme_name=TEXT,
    member_number=TEXT,
    benefit_id=TEXT,
    legacy_claim_number=TEXT,
    name=TEXT,
    gender=TEXT,
    birth_date=DATE,
    claim_type=TEXT,
    event_date=DATE,
    notified_date=DATE,
    reported_date=DATE,
    decision_date=DATE,
    waiting_period=INT,
    waiting_units=TEXT,
    benefit_amount=DOUBLE,
    outcome=TEXT,
    closed_reason=TEXT,
    closed_date=DATE,
    cause=TEXT,
    benefit_period=TEXT,
    benefit_end_date=DATE,
    joined_date=DATE,
    amount_paid=MONEY,
    first_paid=DATE,
    last_paid=DATE,
    processed_date=DATE,
    run_date=DATE,
    rollup_notes=TEXT,
)

CHECKED_CLAIMS = make_schema(
    **get_column_types(COMBINED_CLAIMS), tender_exceptions=TEXT, claims_exceptions=TEXT
)

# A combined claims table re-imported after manual editing, with row numbers and amounts to two decimal places.
CLAIM_REGISTER = make_schema(
    row_no=BIGINT, **{**get_column_types(COMBINED_CLAIMS), "benefit_amount": MONEY}
)

EXTRACT_SCHEMAS = {
    "lookup_sheets": LOOKUP_SHEETS,
    "open_claims": OPEN_CLAIMS,
    "closed_claims": CLOSED_CLAIMS,
    "legacy_payments": LEGACY_PAYMENTS,
    "claim_returns": CLAIM_RETURNS,
    "benefits": BENEFITS,
    "case_records": CASE_RECORDS,
    "payment_headers": PAYMENT_HEADERS,
    "payment_lines": PAYMENT_LINES,
    "claim_links": CLAIM_LINKS,
    "claim_register": CLAIM_REGISTER,
    "report_lines": REPORT_LINES,
}

# Source columns that no job uses, so an extract may omit them.
OPTIONAL_COLUMNS = {
    "closed_claims": ("product", "pay_source"),
    "benefits": ("created_date",),
    "case_records": ("salutation", "middle_name", "fund_member"),
    "payment_headers": ("paid_start", "paid_through", "created_date"),
}
