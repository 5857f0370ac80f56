SELECT fy, sector, WorkSheetName, TableID, SubCode, count(*) AS "rows",
       CAST(coalesce(sum(abs(amount)), 0) AS DECIMAL(38, 6)) AS abs_amount
FROM enriched
WHERE is_unmapped = 1 AND fy IN ('2019-20', '2020-21', '2021-22', '2022-23', '2023-24')
GROUP BY fy, sector, WorkSheetName, TableID, SubCode
ORDER BY abs_amount DESC, fy ASC NULLS FIRST, sector ASC NULLS FIRST, WorkSheetName ASC NULLS FIRST,
         TableID ASC NULLS FIRST, SubCode ASC NULLS FIRST
LIMIT 300
