WITH seed AS (
    SELECT sector, org_name_raw, min(fy) AS first_fy, max(fy) AS last_fy, count(*) AS n
    FROM fact GROUP BY sector, org_name_raw),
reg AS (
    SELECT DISTINCT sector, org_name_raw, provider_id FROM provider_register WHERE provider_id IS NOT NULL)
SELECT r.provider_id, count(*) AS n_spellings,
       list_sort(list(DISTINCT s.org_name_raw)) AS spellings, list_sort(list(DISTINCT s.sector)) AS sectors,
       min(s.first_fy) AS first_fy_seen, max(s.last_fy) AS last_fy_seen, CAST(sum(s.n) AS BIGINT) AS "rows"
FROM seed s JOIN reg r ON r.sector = s.sector AND r.org_name_raw = s.org_name_raw
GROUP BY r.provider_id
