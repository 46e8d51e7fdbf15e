"""Prepare text corpora for language model training: extract, filter, deduplicate, redact, count and pack.

Operators take a DataFrame with the columns ``doc_id`` and ``text``. Unless documented otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Each input row produces one output row, including duplicates and null ids. Empty input produces empty output.
* Other columns pass through unchanged. An added column overwrites any existing column with the same name.

Intermediate tables are written to the shared scratch folder, so losing an executor only reruns its active tasks.
"""
