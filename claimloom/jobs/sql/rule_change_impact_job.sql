SELECT measure, item, count(*) FILTER (NOT edited) AS rows_before, count(*) FILTER (edited) AS rows_after,
    coalesce(sum(amount_paid) FILTER (NOT edited), 0)::DECIMAL(18, 2) AS paid_before,
    coalesce(sum(amount_paid) FILTER (edited), 0)::DECIMAL(18, 2) AS paid_after
FROM (
    SELECT *, false AS edited FROM {measured_items}
    UNION ALL
    SELECT *, true FROM {proposed_measured_items}
)
GROUP BY measure, item
