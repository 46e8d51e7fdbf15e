SELECT *, NULL::VARCHAR AS reviewed_flag FROM checked_claims
