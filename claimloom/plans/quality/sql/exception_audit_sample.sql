SELECT message, row_no, (row_number() OVER (PARTITION BY message ORDER BY ticket))::INTEGER AS draw,
    count(*) OVER (PARTITION BY message) AS population, member_number, benefit_id
FROM (
    SELECT DISTINCT message, row_no, member_number, benefit_id,
        sha256('audit|' || message || '|' || row_no::VARCHAR) AS ticket
    FROM claim_messages
)
QUALIFY draw <= 25
