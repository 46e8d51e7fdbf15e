"""Streaming jobs that incrementally update stored tables as extracts arrive.

Rows may arrive years late and must still be counted, so no stream uses a watermark. State therefore grows with
the number of keys; the recommended session settings use the RocksDB state store.
"""
