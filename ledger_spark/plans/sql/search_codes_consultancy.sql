SELECT DISTINCT SubCode, subcode_label, WorkSheetName FROM code_list
WHERE (contains(lower(subcode_label), 'consult') OR contains(lower(subcode_label), 'advisory') OR contains(lower(subcode_label), 'professional'))
