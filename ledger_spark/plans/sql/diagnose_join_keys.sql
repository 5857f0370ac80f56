SELECT 'fy+SubCode' AS key_set, f.fy, f.sector, count(*) AS fact_rows,
       count(*) FILTER (WHERE c.matched IS NULL) AS unmatched_rows
FROM fact f LEFT JOIN (SELECT *, 1 AS matched FROM code_list) c ON c.fy = f.fy AND c.SubCode = f.SubCode
GROUP BY f.fy, f.sector
UNION ALL
SELECT 'fy+TableID+SubCode', f.fy, f.sector, count(*), count(*) FILTER (WHERE c.matched IS NULL)
FROM fact f LEFT JOIN (SELECT *, 1 AS matched FROM code_list) c
  ON c.fy = f.fy AND CAST(c.TableID AS VARCHAR) = CAST(f.TableID AS VARCHAR) AND c.SubCode = f.SubCode
GROUP BY f.fy, f.sector
UNION ALL
SELECT 'fy+WorkSheetName+TableID+SubCode', f.fy, f.sector, count(*), count(*) FILTER (WHERE c.matched IS NULL)
FROM fact f LEFT JOIN (SELECT *, 1 AS matched FROM code_list) c
  ON c.fy = f.fy AND c.WorkSheetName = f.WorkSheetName
 AND CAST(c.TableID AS VARCHAR) = CAST(f.TableID AS VARCHAR) AND c.SubCode = f.SubCode
GROUP BY f.fy, f.sector
