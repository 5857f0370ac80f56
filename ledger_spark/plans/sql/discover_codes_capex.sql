SELECT SubCode, subcode_label, WorkSheetName, count(DISTINCT fy) AS years_present FROM code_list
WHERE ((contains(WorkSheetName, 'PPE') OR contains(WorkSheetName, 'Intangible')) AND (contains(lower(subcode_label), 'addition') OR contains(lower(subcode_label), 'purchase') OR contains(lower(subcode_label), 'acquisition')))
GROUP BY SubCode, subcode_label, WorkSheetName
ORDER BY WorkSheetName ASC NULLS FIRST, SubCode ASC NULLS FIRST, subcode_label ASC NULLS FIRST LIMIT 20
