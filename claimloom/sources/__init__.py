"""Readers for extracts, CSV deliveries and databases, and writers for tables and CSV outputs."""
