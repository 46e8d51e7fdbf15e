"""Queries on raw deliveries over a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.deliveries import audits
from claimloom.sources.deliveries import Delivery
from claimloom.sources.extracts import Extracts


def report_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered CSV file's run date and its counts of fields, data lines and bad lines."""
    return audits.audit_files(Delivery(Extracts(spark, folder)["report_lines"]))


def report_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find delivered files whose columns differ from those of most files for the same report."""
    return audits.detect_header_drift(Delivery(Extracts(spark, folder)["report_lines"]))


def date_text_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the date strings in closed claims and payments to expose values that cannot be parsed."""
    extracts = Extracts(spark, folder)
    return audits.profile_date_values(
        extracts[table]
        for table in ("closed_claims", "legacy_payments", "payment_lines")
    )
