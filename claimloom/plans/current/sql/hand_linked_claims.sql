-- Needs a table hand_links (external_claim, benefit_id), and the end date 2019-09-30.
WITH named AS (
    SELECT benefit_id, external_claim, sheet_paid, first_paid, last_paid, processed_date,
        bool_or(EXISTS (
            SELECT 1 FROM hand_links l
            WHERE l.external_claim = c.external_claim AND l.benefit_id IN (c.benefit_id, c.additional_id)
        )) AS hit
    FROM current_claims_external_job c
    GROUP BY benefit_id, external_claim, sheet_paid, first_paid, last_paid, processed_date
), stated AS (
    SELECT n.*, CASE
        WHEN e.link_state IS NULL THEN 'none'
        WHEN e.link_state = 'linked' THEN 'linked'
        WHEN sum(hit::INTEGER) OVER claim = 0 THEN 'unnamed'
        WHEN sum(hit::INTEGER) OVER claim > 1 THEN 'conflict'
        WHEN hit THEN 'by_hand'
        ELSE 'elsewhere'
    END AS link_state
    FROM named n
    LEFT JOIN external_payment_links e ON n.external_claim = e.external_claim
    WINDOW claim AS (PARTITION BY n.external_claim)
)
SELECT benefit_id, s.external_claim, link_state, coalesce(t.amount_paid, 0)::DECIMAL(18, 2) AS external_paid, sheet_paid,
    (coalesce(t.amount_paid, 0) + sheet_paid)::DECIMAL(18, 2) AS amount_paid,
    list_min([s.first_paid, t.first_paid]) AS first_paid, list_max([s.last_paid, t.last_paid]) AS last_paid,
    list_max([s.processed_date, t.processed_date]) AS processed_date
FROM stated s
LEFT JOIN external_payment_totals t ON t.external_claim = if(link_state IN ('linked', 'by_hand'), s.external_claim, NULL)
