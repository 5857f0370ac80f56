SELECT file_id, sheet_index, anchor_row, code_col FROM code_anchors
