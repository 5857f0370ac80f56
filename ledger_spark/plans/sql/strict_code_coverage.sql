SELECT f.fy, f.sector, count(*) AS fact_rows,
       count(*) FILTER (WHERE c.matched IS NULL) AS unmatched_rows
FROM fact f
LEFT JOIN (SELECT *, 1 AS matched FROM code_list) c
  ON c.fy = f.fy AND c.WorkSheetName = f.WorkSheetName AND c.TableID = f.TableID AND c.SubCode = f.SubCode
GROUP BY f.fy, f.sector
