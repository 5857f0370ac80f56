SELECT f.file_id, f.file_name, s.sheet_index, s.sheet_name,
       CAST(coalesce(n.sheet_count, 0) AS INTEGER) AS sheet_count,
       CASE WHEN s.sheet_index IS NULL THEN 'unreadable' END AS error
FROM return_files f
LEFT JOIN sheets s ON s.file_id = f.file_id
LEFT JOIN (SELECT file_id, count(*) AS sheet_count FROM sheets GROUP BY file_id) n ON n.file_id = f.file_id
