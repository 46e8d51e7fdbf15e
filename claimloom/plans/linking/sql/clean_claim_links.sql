SELECT pieces[1] AS member_number,
    CASE pieces[2] WHEN 'DTH' THEN 'Death with TI' WHEN 'SC/IP' THEN 'DII' ELSE pieces[2] END AS claim_type,
    coalesce(new_benefit_id, benefit_id) AS benefit_id
FROM (SELECT *, string_split(legacy_key, ',') AS pieces FROM claim_links)
