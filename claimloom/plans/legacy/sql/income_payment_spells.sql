WITH income AS (
    SELECT *, row_number() OVER (ORDER BY member_number, start_date, end_date) AS place
    FROM ledger_rows
    WHERE claim_type = 'DII' AND member_number IS NOT NULL AND start_date <= end_date
), reached AS (
    SELECT *, max(end_date) OVER (
        PARTITION BY member_number ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS paid_until
    FROM income
), spells AS (
    SELECT *, max(CASE WHEN paid_until IS NULL OR start_date > paid_until + 1 THEN start_date END) OVER (
        PARTITION BY member_number ORDER BY place
    ) AS spell_start
    FROM reached
)
SELECT member_number, spell_start, max(end_date) AS spell_end, count(*) AS payments,
    sum(coalesce(gross_amount, 0))::DECIMAL(18, 2) AS amount_paid,
    (sum(end_date - start_date + 1) - (max(end_date) - spell_start + 1))::BIGINT AS overlap_days
FROM spells
GROUP BY member_number, spell_start
