SELECT 'fy' AS column_name, fy AS value, count(*) AS n_rows FROM fact GROUP BY fy
UNION ALL SELECT 'sector', sector, count(*) FROM fact GROUP BY sector
UNION ALL (SELECT 'WorkSheetName', WorkSheetName, count(*) AS n FROM fact GROUP BY WorkSheetName
           ORDER BY n DESC, WorkSheetName ASC NULLS FIRST LIMIT 10)
UNION ALL (SELECT 'org_name_raw', org_name_raw, count(*) AS n FROM fact GROUP BY org_name_raw
           ORDER BY n DESC, org_name_raw ASC NULLS FIRST LIMIT 10)
UNION ALL SELECT 'code_list.fy', fy, count(*) FROM code_list GROUP BY fy
