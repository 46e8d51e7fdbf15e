SELECT member_number, count(*) AS payments, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM legacy_payments
WHERE member_number IS NOT NULL
GROUP BY member_number
QUALIFY payments >= 0.0005 * total_rows
