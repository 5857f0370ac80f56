SELECT SubCode, subcode_label, WorkSheetName, count(DISTINCT fy) AS years_present FROM code_list
WHERE (contains(lower(subcode_label), 'it ') OR contains(lower(subcode_label), ' it') OR contains(lower(subcode_label), 'digital') OR contains(lower(subcode_label), 'technology') OR contains(lower(subcode_label), 'information') OR contains(lower(subcode_label), 'computer') OR contains(lower(subcode_label), 'software') OR contains(lower(subcode_label), 'hardware') OR contains(lower(subcode_label), 'system'))
GROUP BY SubCode, subcode_label, WorkSheetName
