"""Claims business logic, implemented as DataFrame transformations.

In each domain package, ``queries`` applies these transformations to a directory of extracts, and ``sql``
provides an independent DuckDB implementation used to validate the results.
"""
