SELECT SubCode, subcode_label, WorkSheetName, count(DISTINCT fy) AS years_present FROM code_list
WHERE (WorkSheetName = 'TAC13 Intangibles')
GROUP BY SubCode, subcode_label, WorkSheetName
