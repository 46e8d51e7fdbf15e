SELECT DISTINCT *
FROM (
    SELECT k.member_number, k.claim_type, k.benefit_id,
        unnest([
            'scheme_number', 'gender', 'birth_date', 'joined_date', 'event_date', 'notified_date', 'decision_date'
        ]) AS field,
        unnest([
            l.scheme_number, l.gender, l.birth_date::VARCHAR, l.joined_date::VARCHAR, l.event_date::VARCHAR,
            l.notified_date::VARCHAR, l.decision_date::VARCHAR
        ]) AS legacy_value,
        unnest([
            c.scheme_number, c.gender, c.birth_date::VARCHAR, c.joined_date::VARCHAR, c.event_date::VARCHAR,
            c.notified_date::VARCHAR, c.decision_date::VARCHAR
        ]) AS current_value
    FROM clean_claim_links k
    JOIN legacy_claims_job l ON k.member_number = l.member_number AND k.claim_type = l.claim_type
    JOIN current_claims_job c ON k.benefit_id = c.benefit_id
)
WHERE legacy_value <> current_value
