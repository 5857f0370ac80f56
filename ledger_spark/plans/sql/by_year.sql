SELECT fy, count(*) AS records, count(DISTINCT org_name_raw) AS orgs,
       count(DISTINCT SubCode) AS subcodes, CAST(sum(amount) AS DECIMAL(38, 6)) AS total_amount, CAST(avg(amount) AS DOUBLE) AS avg_amount
FROM fact GROUP BY fy
