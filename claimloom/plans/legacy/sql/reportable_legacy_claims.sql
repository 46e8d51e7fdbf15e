SELECT * FROM mapped_legacy_claims WHERE closed_reason <> 'Set up in error' AND outcome IS DISTINCT FROM 'Exclude'
