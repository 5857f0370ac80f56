SELECT fy, sector, count(amount) AS amount_rows,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 6)) AS amount_sum
FROM fact GROUP BY fy, sector
