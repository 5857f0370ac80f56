SELECT f.sector, f.org_name_raw, count(*) AS "rows", min(f.fy) AS first_fy_seen, max(f.fy) AS last_fy_seen,
       CAST(coalesce(sum(abs(f.amount)), 0) AS DECIMAL(38, 6)) AS abs_amount
FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM provider_register p
                  WHERE p.sector = f.sector AND p.org_name_raw = f.org_name_raw)
GROUP BY f.sector, f.org_name_raw
