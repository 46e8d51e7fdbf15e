WITH findings AS (
    SELECT * FROM missing_value_exceptions
    UNION ALL SELECT * FROM outcome_exceptions
    UNION ALL SELECT * FROM payment_exceptions
    UNION ALL SELECT * FROM date_exceptions
    UNION ALL
    SELECT row_no, 29, 'Duration implied by Payment/SI longer Benefit Period over 10%', true
    FROM benefit_period_overrun
    WHERE overrun
), lists AS (
    SELECT row_no, string_agg(message || ' - ', '' ORDER BY rule_no) AS for_tender,
        string_agg(if(in_claims_list, message || ' - ', ''), '' ORDER BY rule_no) AS for_claims
    FROM findings
    GROUP BY row_no
)
SELECT c.*, coalesce(rollup_notes, '') || for_tender AS tender_exceptions,
    coalesce(rollup_notes, '') || for_claims AS claims_exceptions
FROM claims_to_check c
JOIN lists ON c.row_no = lists.row_no
