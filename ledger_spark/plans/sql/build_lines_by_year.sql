SELECT TableID, MainCode, SubCode, RowNumber, line_label,
       CAST(NULL AS VARCHAR) AS category_1, CAST(NULL AS VARCHAR) AS category_2,
       CAST(NULL AS VARCHAR) AS is_digital_data_it, CAST(NULL AS VARCHAR) AS notes,
       fy, source_file, source_sheet
FROM (SELECT l.*, t.fy, t.file_name AS source_file, s.sheet_name AS source_sheet
      FROM line_rows l
      JOIN line_sheets k ON k.file_id = l.file_id AND k.sheet_index = l.sheet_index
      JOIN template_files t ON t.file_id = l.file_id
      JOIN sheets s ON s.file_id = l.file_id AND s.sheet_index = l.sheet_index
      WHERE l.RowNumber IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY fy, TableID, MainCode, SubCode, RowNumber
                           ORDER BY source_file, sheet_index, row_idx) = 1
