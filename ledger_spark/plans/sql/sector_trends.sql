SELECT fy, sector, count(*) AS records, CAST(sum(amount) AS DECIMAL(38, 6)) AS total_amount, CAST(avg(amount) AS DOUBLE) AS avg_amount
FROM fact GROUP BY fy, sector
