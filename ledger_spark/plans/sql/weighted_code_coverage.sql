SELECT fy, sector, fact_rows, unmatched_rows, abs_total_amount, abs_unmatched_amount,
       CASE WHEN abs_total_amount <> 0
            THEN CAST(abs_unmatched_amount AS DOUBLE) / CAST(abs_total_amount AS DOUBLE) END AS share_unmatched_abs
FROM (SELECT f.fy, f.sector, count(*) AS fact_rows,
             count(*) FILTER (WHERE c.matched IS NULL) AS unmatched_rows,
             CAST(coalesce(sum(abs(f.amount)), 0) AS DECIMAL(38, 6)) AS abs_total_amount,
             CAST(coalesce(sum(abs(f.amount)) FILTER (WHERE c.matched IS NULL), 0) AS DECIMAL(38, 6)) AS abs_unmatched_amount
      FROM (SELECT *, regexp_replace(lower(WorkSheetName), '[^a-z0-9]+', '', 'g') AS ws_key FROM fact) f
      LEFT JOIN (SELECT *, regexp_replace(lower(WorkSheetName), '[^a-z0-9]+', '', 'g') AS ws_key, 1 AS matched
                 FROM code_list) c
        ON c.fy = f.fy AND c.ws_key = f.ws_key AND c.SubCode = f.SubCode
      GROUP BY f.fy, f.sector)
