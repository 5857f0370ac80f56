WITH cand AS (
    SELECT h.file_id, h.sheet_index, a.target, h.col_idx, h.value, a.priority
    FROM header_cells h
    JOIN data_sheets d ON d.file_id = h.file_id AND d.sheet_index = h.sheet_index
    JOIN data_aliases a ON a.alias = h.key
    UNION ALL
    SELECT h.file_id, h.sheet_index, a.target, h.col_idx, h.value, a.priority
    FROM header_cells h
    JOIN ft_mapping_sheets m ON m.file_id = h.file_id AND m.sheet_index = h.sheet_index
    JOIN mapping_aliases a ON a.alias = h.key)
SELECT file_id, sheet_index, target, col_idx, value AS header
FROM cand
QUALIFY row_number() OVER (PARTITION BY file_id, sheet_index, target ORDER BY priority, col_idx DESC) = 1
