SELECT (2 - grouping(scheme_number) - grouping(paid_year))::INTEGER AS level, scheme_number, paid_year,
    count(*) AS payments, count(DISTINCT member) AS members
FROM (
    SELECT scheme_number, year(day_first(processed_date))::INTEGER AS paid_year,
        whole_number_text(member_number) AS member
    FROM legacy_payments
)
WHERE member IS NOT NULL AND paid_year IS NOT NULL
GROUP BY ROLLUP (scheme_number, paid_year)
