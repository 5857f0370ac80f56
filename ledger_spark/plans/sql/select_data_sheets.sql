SELECT f.file_id, f.file_name, d.sheet_index, s.sheet_name, d.sheet_index IS NOT NULL AS found
FROM data_files f
LEFT JOIN data_sheets d ON d.file_id = f.file_id
LEFT JOIN sheets s ON s.file_id = d.file_id AND s.sheet_index = d.sheet_index
