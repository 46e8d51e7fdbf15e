"""Consolidate group-insurance claims from a legacy and a current system, and run data quality checks."""

__version__ = "0.3.0"
