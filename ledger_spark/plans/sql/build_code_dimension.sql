SELECT fy, WorkSheetName, SubCode, subcode_label, source_file, TableID
FROM (SELECT t.fy, regexp_replace(f.sheet_name, '^\s+|\s+$', '', 'g') AS WorkSheetName, l.SubCode,
             CASE WHEN regexp_replace(l.subcode_label, '^\s+|\s+$', '', 'g') <> '' THEN l.subcode_label END AS subcode_label,
             t.file_name AS source_file, i.table_id AS TableID, l.sheet_index, l.row_idx
      FROM code_labels l
      JOIN form_sheets f ON f.file_id = l.file_id AND f.sheet_index = l.sheet_index
      JOIN template_files t ON t.file_id = l.file_id
      LEFT JOIN table_ids i ON i.file_id = l.file_id AND i.sheet_index = l.sheet_index)
QUALIFY row_number() OVER (PARTITION BY fy, WorkSheetName, SubCode
                           ORDER BY source_file DESC, sheet_index DESC, row_idx DESC) = 1
