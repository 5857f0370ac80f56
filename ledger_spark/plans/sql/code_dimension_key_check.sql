SELECT fy, ws_key, SubCode, count(*) AS n_rows, list_sort(list(DISTINCT WorkSheetName)) AS sheet_names
FROM (SELECT *, regexp_replace(lower(WorkSheetName), '[^a-z0-9]+', '', 'g') AS ws_key FROM code_list)
GROUP BY fy, ws_key, SubCode
HAVING count(*) > 1
