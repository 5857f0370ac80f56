SELECT fy, sector, WorkSheetName, count(*) AS record_count,
       count(DISTINCT org_name_raw) AS unique_orgs, count(DISTINCT SubCode) AS unique_subcodes, CAST(sum(amount) AS DECIMAL(38, 6)) AS total_amount, CAST(avg(amount) AS DOUBLE) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM fact GROUP BY fy, sector, WorkSheetName
