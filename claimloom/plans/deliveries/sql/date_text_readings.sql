SELECT *, day_first(date_text) AS day_first, sheet_date(date_text) AS sheet_date
FROM (
    SELECT date_text, count(*) AS uses
    FROM (
        SELECT unnest([birth_date, event_date, notified_date, decision_date, finalised_date]) AS date_text
        FROM closed_claims
        UNION ALL SELECT unnest([processed_date, start_date, end_date]) FROM legacy_payments
        UNION ALL SELECT unnest([processed_date, start_date, end_date]) FROM payment_lines
    )
    WHERE date_text IS NOT NULL
    GROUP BY date_text
)
