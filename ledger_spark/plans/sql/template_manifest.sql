SELECT file_id, file_name, fy FROM template_files
