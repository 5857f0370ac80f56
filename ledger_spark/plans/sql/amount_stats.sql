SELECT count(*) AS total_records, count(amount) AS non_null_amounts, CAST(sum(amount) AS DECIMAL(38, 6)) AS total_amount, CAST(avg(amount) AS DOUBLE) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM fact
