SELECT
    CASE
        WHEN NOT has_header THEN 'no_header'
        WHEN header_status IS NULL OR header_status NOT IN ('Processed', 'Approved', 'Released') THEN 'bad_status'
        WHEN l.processed_date IS NULL THEN 'no_date'
        WHEN l.processed_date < DATE '2019-06-08' THEN 'before_cutover'
        WHEN l.processed_date > DATE '2019-11-13' THEN 'after_end'
        WHEN NOT has_benefit THEN 'no_benefit'
        WHEN business_type IS DISTINCT FROM 'Group' THEN 'not_group'
        WHEN t.amount_paid IS NULL THEN 'null_total'
        ELSE 'counted'
    END AS disposition,
    count(*) AS lines, sum(coalesce(amount, 0))::DECIMAL(18, 2) AS amount
FROM dated_system_lines l
LEFT JOIN system_payment_totals t ON l.benefit_id = t.benefit_id
GROUP BY disposition
