"""Claim scoring models: decline risk, income duration, record linkage and anomaly detection."""
