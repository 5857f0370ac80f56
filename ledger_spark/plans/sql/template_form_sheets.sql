SELECT file_id, sheet_index, sheet_name FROM form_sheets
