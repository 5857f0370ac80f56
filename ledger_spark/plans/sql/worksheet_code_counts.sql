SELECT WorkSheetName, count(*) AS n_rows FROM code_list GROUP BY WorkSheetName
ORDER BY n_rows DESC, WorkSheetName ASC NULLS FIRST LIMIT 10
