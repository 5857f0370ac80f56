SELECT sector, count(*) AS records, count(DISTINCT org_name_raw) AS orgs,
       count(DISTINCT fy) AS years, CAST(sum(amount) AS DECIMAL(38, 6)) AS total_amount, CAST(avg(amount) AS DOUBLE) AS avg_amount,
       100.0::DOUBLE * count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS pct_records
FROM fact GROUP BY sector
