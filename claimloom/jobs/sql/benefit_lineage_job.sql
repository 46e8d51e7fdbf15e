WITH folds AS (
    SELECT r.benefit_id AS host, r.additional_id,
        unnest([r.benefit_id, r.additional_id, t.contribution_id, t.additional_contribution_id]) AS carried
    FROM rollup_additional r
    JOIN rollup_contributions t ON r.benefit_id = t.benefit_id
), legacy_ids AS (
    SELECT k.benefit_id
    FROM handed_over_legacy_claims l
    LEFT JOIN clean_claim_links k
        ON l.member_number IS NOT DISTINCT FROM k.member_number AND l.claim_type IS NOT DISTINCT FROM k.claim_type
), reported AS (
    SELECT c.benefit_id AS host, c.additional_id, greatest(1, (
        SELECT count(*) FROM legacy_ids l WHERE l.benefit_id IS NOT DISTINCT FROM missing_as_null(c.benefit_id)
    )) AS bound
    FROM current_claims_job c
), counted AS (
    SELECT carried, count(bound) AS in_current, sum(bound) AS in_bound, bool_or(carried = f.host) AS has_own_row
    FROM folds f
    LEFT JOIN reported r ON f.host = r.host AND f.additional_id IS NOT DISTINCT FROM r.additional_id
    GROUP BY carried
)
SELECT b.benefit_id, b.case_number,
    CASE
        WHEN b.business_type IS DISTINCT FROM 'Group' THEN 'not_group'
        WHEN carried IS NULL THEN 'lost_in_rollup'
        WHEN in_current = 0 THEN 'out_of_scope'
        WHEN NOT has_own_row THEN 'folded'
        WHEN b.benefit_id IN ('', 'NA') THEN 'id_lost'
        WHEN b.benefit_id IN (SELECT benefit_id FROM link_legacy_claims) THEN 'merged'
        ELSE 'current_only'
    END AS fate,
    p.amount_paid, coalesce(in_current, 0) AS current_rows, coalesce(in_bound, 0)::BIGINT AS bound_rows
FROM benefits b
LEFT JOIN benefit_paid_to_date p ON b.benefit_id = p.benefit_id
LEFT JOIN counted ON b.benefit_id = carried
