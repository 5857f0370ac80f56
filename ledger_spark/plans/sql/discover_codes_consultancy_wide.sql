SELECT SubCode, subcode_label, WorkSheetName, count(DISTINCT fy) AS years_present FROM code_list
WHERE (contains(lower(subcode_label), 'consult') OR contains(lower(subcode_label), 'advisory') OR contains(lower(subcode_label), 'professional') OR contains(lower(subcode_label), 'contractor') OR contains(lower(subcode_label), 'outsourc'))
GROUP BY SubCode, subcode_label, WorkSheetName
