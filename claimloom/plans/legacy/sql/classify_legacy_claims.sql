SELECT * FROM mapped_legacy_claims WHERE outcome IS NOT NULL
