SELECT TableID, MainCode, SubCode, RowNumber, line_label,
       CAST(NULL AS VARCHAR) AS category_1, CAST(NULL AS VARCHAR) AS category_2,
       CAST(NULL AS VARCHAR) AS is_digital_data_it, CAST(NULL AS VARCHAR) AS notes,
       fy_source, source_file, source_sheet
FROM (SELECT l.*, d.fy AS fy_source, d.file_name AS source_file, m.sheet_name AS source_sheet,
             coalesce(TRY_CAST(regexp_extract(d.fy, '^([0-9]{4})-[0-9]{2}$', 1) AS INTEGER), 0) AS fy_start
      FROM line_rows l
      JOIN ft_mapping_sheets m ON m.file_id = l.file_id AND m.sheet_index = l.sheet_index
      JOIN line_sheets k ON k.file_id = l.file_id AND k.sheet_index = l.sheet_index
      JOIN data_files d ON d.file_id = l.file_id
      WHERE l.TableID IS NOT NULL AND l.MainCode IS NOT NULL AND l.SubCode IS NOT NULL AND l.RowNumber IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY TableID, MainCode, SubCode, RowNumber
                           ORDER BY fy_start DESC, source_file DESC, row_idx DESC) = 1
