"""Data quality rules applied to every claim, and summaries of the results."""
