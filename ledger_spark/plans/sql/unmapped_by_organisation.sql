SELECT fy, sector, org_name_raw, unmapped_rows, total_rows, abs_total, abs_unmapped,
       CASE WHEN abs_total <> 0 THEN CAST(abs_unmapped AS DOUBLE) / CAST(abs_total AS DOUBLE) END AS share_abs_unmapped
FROM (SELECT fy, sector, org_name_raw,
             count(*) FILTER (WHERE is_unmapped = 1) AS unmapped_rows,
             count(*) AS total_rows,
             CAST(coalesce(sum(abs(amount)), 0) AS DECIMAL(38, 6)) AS abs_total,
             CAST(coalesce(sum(abs(amount)) FILTER (WHERE is_unmapped = 1), 0) AS DECIMAL(38, 6)) AS abs_unmapped
      FROM enriched GROUP BY fy, sector, org_name_raw)
