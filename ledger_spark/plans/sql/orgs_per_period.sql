SELECT fy, sector, count(DISTINCT org_name_raw) AS orgs,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM fact GROUP BY fy, sector
