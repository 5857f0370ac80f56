SELECT file_id, sheet_index, sheet_name, score FROM ft_mapping_sheets
