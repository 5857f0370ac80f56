SELECT f.fy, f.sector, count(*) AS fact_rows,
       count(*) FILTER (WHERE p.provider_id IS NULL) AS unmatched_rows
FROM fact f LEFT JOIN provider_register p ON p.sector = f.sector AND p.org_name_raw = f.org_name_raw
GROUP BY f.fy, f.sector
