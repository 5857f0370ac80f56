SELECT r.provider_id, f.fy, count(*) AS "rows",
       CAST(sum(f.amount) AS DECIMAL(38, 6)) AS total_amount,
       CAST(coalesce(sum(abs(f.amount)), 0) AS DECIMAL(38, 6)) AS abs_amount,
       count(DISTINCT (f.sector, f.org_name_raw)) AS n_spellings
FROM fact f
JOIN (SELECT DISTINCT sector, org_name_raw, provider_id FROM provider_register
      WHERE provider_id IS NOT NULL) r
  ON r.sector = f.sector AND r.org_name_raw = f.org_name_raw
GROUP BY r.provider_id, f.fy
