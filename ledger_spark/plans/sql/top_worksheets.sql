SELECT WorkSheetName, count(*) AS records, count(DISTINCT org_name_raw) AS orgs, CAST(sum(amount) AS DECIMAL(38, 6)) AS total_amount, CAST(avg(amount) AS DOUBLE) AS avg_amount
FROM fact GROUP BY WorkSheetName
ORDER BY records DESC, WorkSheetName ASC NULLS FIRST LIMIT 20
