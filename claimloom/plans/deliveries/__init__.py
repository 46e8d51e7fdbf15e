"""Validation of delivered files and raw text, and parsing into typed rows."""
