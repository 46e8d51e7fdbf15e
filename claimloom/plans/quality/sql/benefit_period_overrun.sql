WITH waited AS (
    SELECT *, year(event_date) * 12 + month(event_date) - 1
        + waiting_period::BIGINT * if(waiting_units LIKE 'Year%', 12, 1) AS start_month
    FROM claims_to_check
    WHERE claim_type = 'DII'
), started AS (
    SELECT *, CASE
        WHEN waiting_units IN ('Month', 'Months', 'Year', 'Years') THEN CASE
            WHEN start_month BETWEEN 12 AND 119999
            THEN try(make_date(start_month // 12, start_month % 12 + 1, day(event_date)))
        END
        WHEN waiting_units IN ('Week', 'Weeks') THEN try(event_date + waiting_period * 7)
        ELSE try(event_date + waiting_period)
    END AS landed
    FROM waited
), termed AS (
    SELECT *, if(year(landed) BETWEEN 1 AND 9999, landed, NULL) AS period_start,
        try_cast(regexp_extract(benefit_period, 'to age ([0-9]+)', 1) AS INTEGER) AS to_age,
        if(regexp_full_match(benefit_period, '[0-9]+'), try_cast(benefit_period AS INTEGER), NULL) AS term
    FROM started
), ended AS (
    SELECT *, CASE
        WHEN year(birth_date) + to_age BETWEEN 1 AND 9999
            THEN try(make_date(year(birth_date) + to_age, month(birth_date), day(birth_date)))
        WHEN year(period_start) + term <= 9999
            THEN try(make_date(year(period_start) + term, month(period_start), day(period_start)))
    END AS period_end
    FROM termed
), marked AS (
    SELECT *, apart - (period_start + to_months(apart) > period_end)::INTEGER AS whole
    FROM (SELECT *, date_diff('month', period_start, period_end)::INTEGER AS apart FROM ended)
), measured AS (
    SELECT *, date_diff('day', period_start + to_months(whole), period_end) AS elapsed,
        date_diff('day', period_start + to_months(whole), period_start + to_months(whole + 1)) AS month_days
    FROM marked
)
SELECT row_no, period_start, period_end, whole + elapsed / month_days AS period_months,
    coalesce(
        if(benefit_amount < 0, -1, 1) * (
            amount_paid::DECIMAL(38, 2) * 10 * month_days
            - (11 * (whole * month_days + elapsed))::DECIMAL(20, 0) * benefit_amount
        ) > 0,
        false
    ) AS overrun
FROM measured
