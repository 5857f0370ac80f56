SELECT SubCode, subcode_label, WorkSheetName, count(DISTINCT fy) AS years_present FROM code_list
WHERE (WorkSheetName = 'TAC08 Op Exp' AND (contains(lower(subcode_label), 'it') OR contains(lower(subcode_label), 'consult') OR contains(lower(subcode_label), 'professional')))
GROUP BY SubCode, subcode_label, WorkSheetName
