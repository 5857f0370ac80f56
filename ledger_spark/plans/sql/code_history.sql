SELECT SubCode, string_agg(DISTINCT fy, ', ' ORDER BY fy) AS financial_years,
       first(subcode_label ORDER BY fy, WorkSheetName) FILTER (WHERE subcode_label IS NOT NULL) AS label,
       first(WorkSheetName ORDER BY fy, WorkSheetName) AS primary_worksheet,
       count(DISTINCT fy) AS num_years
FROM code_list WHERE SubCode IS NOT NULL GROUP BY SubCode
