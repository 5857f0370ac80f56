SELECT org_name_raw, sector, count(*) AS records, count(DISTINCT fy) AS years, CAST(sum(amount) AS DECIMAL(38, 6)) AS total_amount, CAST(avg(amount) AS DOUBLE) AS avg_amount
FROM fact GROUP BY org_name_raw, sector
ORDER BY records DESC, org_name_raw ASC NULLS FIRST, sector ASC NULLS FIRST LIMIT 20
