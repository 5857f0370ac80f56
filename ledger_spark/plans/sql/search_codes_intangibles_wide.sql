SELECT DISTINCT SubCode, subcode_label, WorkSheetName FROM code_list
WHERE (WorkSheetName = 'TAC13 Intangibles' OR contains(lower(subcode_label), 'software') OR contains(lower(subcode_label), 'licence') OR contains(lower(subcode_label), 'license'))
