WITH reports AS (
    SELECT to_json(o) AS open_row, to_json(c) AS closed_row, to_json(e) AS old_row
    FROM combine_open_claims o
    FULL JOIN clean_closed_claims c
        ON o.member_number IS NOT DISTINCT FROM c.member_number AND o.claim_type IS NOT DISTINCT FROM c.claim_type
    LEFT JOIN clean_old_claims e
        ON coalesce(o.member_number, c.member_number) IS NOT DISTINCT FROM e.member_number
        AND coalesce(o.claim_type, c.claim_type) IS NOT DISTINCT FROM e.claim_type
), contests AS (
    SELECT 'open' AS first_source, 'closed' AS second_source, open_row AS first_row, closed_row AS second_row,
        unnest([
            'scheme_number', 'scheme_name', 'gender', 'birth_date', 'event_date', 'notified_date', 'cause'
        ]) AS field
    FROM reports
    UNION ALL
    SELECT 'closed', 'open', closed_row, open_row, 'sum_insured' FROM reports
    UNION ALL
    SELECT 'open', 'old', open_row, old_row, unnest([
        'joined_date', 'occupation_class', 'hazardous', 'waiting_period', 'benefit_period', 'benefit_end_date',
        'expected_closure_date', 'indexation', 'reopened'
    ])
    FROM reports
)
SELECT field, first_source, second_source, count(one) AS preferred, count(other) FILTER (one IS NULL) AS filled,
    count(*) - count(coalesce(one, other)) AS missing, count(*) FILTER (one <> other) AS overruled
FROM (SELECT *, first_row ->> field AS one, second_row ->> field AS other FROM contests)
GROUP BY field, first_source, second_source
