SELECT file_id, sheet_index, row_idx, SubCode, subcode_label FROM code_labels
