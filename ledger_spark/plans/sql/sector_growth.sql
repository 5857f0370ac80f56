SELECT fy, sector, records, total_amount, prev_fy, prev_total_amount,
       CAST(total_amount - prev_total_amount AS DECIMAL(38, 6)) AS change_amount,
       CASE WHEN prev_total_amount <> 0
            THEN 100.0 * CAST(total_amount - prev_total_amount AS DOUBLE) / CAST(abs(prev_total_amount) AS DOUBLE)
       END AS growth_pct
FROM (
    SELECT fy, sector, records, total_amount,
           lag(fy) OVER (PARTITION BY sector ORDER BY fy) AS prev_fy,
           lag(total_amount) OVER (PARTITION BY sector ORDER BY fy) AS prev_total_amount
    FROM (SELECT fy, sector, count(*) AS records, CAST(sum(amount) AS DECIMAL(38, 6)) AS total_amount
          FROM fact GROUP BY fy, sector) per
) g
