SELECT file_id, file_name, sector, fy FROM data_files
