SELECT file_id, sheet_index, table_id FROM table_ids
