-- Shared definitions for the expected-result SQL of the jobs (DuckDB dialect).
-- The landing tables are views named return_rows, return_files, sheet_list,
-- workbook_cells, provider_register, code_list and line_catalog.
data_aliases(target, alias, priority) AS (
    VALUES ('org_name_raw', 'organisationname', 0), ('org_name_raw', 'orgname', 1),
           ('org_name_raw', 'providername', 2), ('org_name_raw', 'organisation', 3),
           ('WorkSheetName', 'worksheetname', 0), ('TableID', 'tableid', 0),
           ('MainCode', 'maincode', 0), ('RowNumber', 'rownumber', 0), ('SubCode', 'subcode', 0),
           ('amount', 'valuenumber', 0), ('amount', 'total', 1), ('amount', 'amount', 2),
           ('amount', 'valuenumeric', 3), ('amount', 'value', 4)
),
mapping_aliases(target, alias, priority) AS (
    VALUES ('TableID', 'tableid', 0), ('TableID', 'table', 1), ('MainCode', 'maincode', 0),
           ('SubCode', 'subcode', 0), ('RowNumber', 'rownumber', 0), ('RowNumber', 'row', 1),
           ('RowNumber', 'rowno', 2), ('line_label', 'description', 0),
           ('line_label', 'linedescription', 1), ('line_label', 'rowdescription', 2),
           ('line_label', 'narrative', 3), ('line_label', 'label', 4), ('line_label', 'name', 5)
),
sheets AS (
    SELECT DISTINCT file_id, sheet_index, sheet_name FROM sheet_list
),
cells AS (
    SELECT DISTINCT file_id, sheet_index, row_idx, col_idx, value, kind FROM workbook_cells
),
data_files AS (
    SELECT file_id, file_name,
           CASE regexp_extract(file_name, '^TAC_(Trusts|FTs)_([0-9]{4}-[0-9]{2})\.xlsx$', 1)
                WHEN 'Trusts' THEN 'Trust' WHEN 'FTs' THEN 'FT' END AS sector,
           regexp_extract(file_name, '^TAC_(Trusts|FTs)_([0-9]{4}-[0-9]{2})\.xlsx$', 2) AS fy
    FROM return_files
    WHERE regexp_extract(path, '^(.*/)[^/]*$', 1) = '/landing/returns/'
      AND regexp_full_match(file_name, 'TAC_.*\.xlsx')
),
data_sheets AS (
    SELECT f.file_id, f.file_name, f.sector, f.fy, min(s.sheet_index) AS sheet_index
    FROM data_files f JOIN sheets s USING (file_id)
    WHERE regexp_replace(lower(s.sheet_name), '[^a-z0-9]+', '', 'g') = 'alldata'
    GROUP BY f.file_id, f.file_name, f.sector, f.fy
),
fact AS (
    SELECT r.org_name AS org_name_raw, r.worksheet_name AS WorkSheetName, r.table_id AS TableID,
           r.main_code AS MainCode, r.row_number AS RowNumber, r.sub_code AS SubCode,
           CASE WHEN regexp_full_match(regexp_replace(r.amount_text, '^\s+|\s+$', '', 'g'),
                                       '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(r.amount_text, '^\s+|\s+$', '', 'g') AS DECIMAL(28, 6))
           END AS amount,
           d.fy, d.sector, d.file_name AS source_file, d.fy AS schema_version
    FROM return_rows r JOIN data_sheets d ON r.file_id = d.file_id AND r.sheet_index = d.sheet_index
),
enriched AS (
    SELECT f.*, p.provider_id, p.org_name_canonical, c.subcode_label,
           c.source_file AS mapping_source_file,
           CASE WHEN c.subcode_label IS NULL THEN 1 ELSE 0 END AS is_unmapped
    FROM (SELECT *, regexp_replace(lower(WorkSheetName), '[^a-z0-9]+', '', 'g') AS ws_key FROM fact) f
    LEFT JOIN provider_register p ON p.sector = f.sector AND p.org_name_raw = f.org_name_raw
    LEFT JOIN (SELECT *, regexp_replace(lower(WorkSheetName), '[^a-z0-9]+', '', 'g') AS ws_key
               FROM code_list) c
      ON c.fy = f.fy AND c.ws_key = f.ws_key AND c.SubCode = f.SubCode
),
template_files AS (
    SELECT file_id, file_name,
        CASE
          WHEN regexp_matches(file_name, '(^|[^0-9])[0-9]{4}-(to-)?[0-9]{4}([^0-9]|$)') THEN
            regexp_extract(file_name, '(^|[^0-9])([0-9]{4})-(to-)?[0-9]{4}([^0-9]|$)', 2) || '-' ||
            right(regexp_extract(file_name, '(^|[^0-9])[0-9]{4}-(to-)?([0-9]{4})([^0-9]|$)', 3), 2)
          WHEN regexp_matches(file_name, '(^|[^0-9])[0-9]{4}-[0-9]{2}([^0-9]|$)') THEN
            regexp_extract(file_name, '(^|[^0-9])([0-9]{4}-[0-9]{2})([^0-9]|$)', 2)
          WHEN regexp_matches(file_name, '(^|[^0-9])[0-9]{6}([^0-9]|$)') THEN
            regexp_extract(file_name, '(^|[^0-9])([0-9]{4})([0-9]{2})([^0-9]|$)', 2) || '-' ||
            regexp_extract(file_name, '(^|[^0-9])([0-9]{4})([0-9]{2})([^0-9]|$)', 3)
          WHEN regexp_matches(file_name, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN
            '20' || regexp_extract(file_name, '(^|[^0-9])([0-9]{2})([0-9]{2})([^0-9]|$)', 2) || '-' ||
            regexp_extract(file_name, '(^|[^0-9])([0-9]{2})([0-9]{2})([^0-9]|$)', 3)
          ELSE 'unknown'
        END AS fy
    FROM return_files
    WHERE starts_with(path, '/landing/templates/') AND suffix(file_name, '.xlsx')
),
form_sheets AS (
    SELECT s.file_id, s.sheet_index, s.sheet_name
    FROM sheets s
    WHERE s.file_id IN (SELECT file_id FROM return_files
                        WHERE starts_with(path, '/landing/templates/') AND suffix(file_name, '.xlsx'))
      AND starts_with(lower(regexp_replace(s.sheet_name, '^\s+|\s+$', '', 'g')), 'tac')
),
form_code_cells AS (
    SELECT c.file_id, c.sheet_index, c.row_idx, c.col_idx, c.value
    FROM cells c JOIN form_sheets f ON c.file_id = f.file_id AND c.sheet_index = f.sheet_index
    WHERE c.kind = 'text'
      AND regexp_full_match(regexp_replace(c.value, '^\s+|\s+$', '', 'g'), '[A-Z]{2,5}[0-9]{3,4}[A-Z]?')
),
code_anchor_candidates AS (
    SELECT c.file_id, c.sheet_index, r.r, c.col_idx, count(DISTINCT c.row_idx) AS hits
    FROM form_code_cells c, range(0, 40) AS r(r)
    WHERE c.row_idx BETWEEN r.r + 1 AND r.r + 14
    GROUP BY c.file_id, c.sheet_index, r.r, c.col_idx
    HAVING count(DISTINCT c.row_idx) >= 3
),
code_anchors AS (
    SELECT file_id, sheet_index, CAST(r AS INTEGER) AS anchor_row, col_idx AS code_col
    FROM (SELECT *, row_number() OVER (PARTITION BY file_id, sheet_index ORDER BY r, col_idx) AS rk
          FROM code_anchor_candidates)
    WHERE rk = 1
),
code_labels AS (
    SELECT c.file_id, c.sheet_index, c.row_idx,
           regexp_replace(c.value, '^\s+|\s+$', '', 'g') AS SubCode,
           (SELECT regexp_replace(l.value, '^\s+|\s+$', '', 'g')
            FROM cells l
            WHERE l.file_id = c.file_id AND l.sheet_index = c.sheet_index AND l.row_idx = c.row_idx
              AND l.col_idx < a.code_col AND l.kind = 'text'
              AND regexp_replace(l.value, '^\s+|\s+$', '', 'g') <> ''
            ORDER BY l.col_idx LIMIT 1) AS subcode_label
    FROM form_code_cells c JOIN code_anchors a ON c.file_id = a.file_id AND c.sheet_index = a.sheet_index
    WHERE c.col_idx = a.code_col AND c.row_idx > a.anchor_row
),
table_id_markers AS (
    SELECT file_id, sheet_index, row_idx, col_idx
    FROM (SELECT c.file_id, c.sheet_index, c.row_idx, c.col_idx,
                 row_number() OVER (PARTITION BY c.file_id, c.sheet_index ORDER BY c.row_idx, c.col_idx) AS rk
          FROM cells c
          JOIN form_sheets f ON c.file_id = f.file_id AND c.sheet_index = f.sheet_index
          JOIN (SELECT file_id, sheet_index, max(col_idx) AS last_col FROM cells GROUP BY ALL) w
            ON c.file_id = w.file_id AND c.sheet_index = w.sheet_index
          WHERE c.row_idx < 60 AND contains(lower(c.value), 'table id') AND c.col_idx < w.last_col)
    WHERE rk = 1
),
table_ids AS (
    SELECT m.file_id, m.sheet_index,
           CASE WHEN regexp_full_match(regexp_replace(v.value, '^\s+|\s+$', '', 'g'),
                                       '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(v.value, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER)
           END AS table_id
    FROM table_id_markers m
    LEFT JOIN (SELECT file_id, sheet_index, row_idx, col_idx, max(value) AS value FROM cells GROUP BY ALL) v
      ON v.file_id = m.file_id AND v.sheet_index = m.sheet_index AND v.row_idx = m.row_idx
     AND v.col_idx = m.col_idx + 1
),
ft_mapping_sheets AS (
    SELECT file_id, sheet_index, sheet_name, score
    FROM (SELECT s.file_id, s.sheet_index, s.sheet_name,
                 CAST(contains(regexp_replace(lower(s.sheet_name), '[^a-z0-9]+', '', 'g'), 'mapping') AS INTEGER)
               + CAST(contains(regexp_replace(lower(s.sheet_name), '[^a-z0-9]+', '', 'g'), 'schedule') AS INTEGER)
               + CAST(contains(regexp_replace(lower(s.sheet_name), '[^a-z0-9]+', '', 'g'), 'lookup') AS INTEGER)
               + CAST(contains(regexp_replace(lower(s.sheet_name), '[^a-z0-9]+', '', 'g'), 'reference') AS INTEGER)
               + CAST(contains(regexp_replace(lower(s.sheet_name), '[^a-z0-9]+', '', 'g'), 'code') AS INTEGER)
                 AS score
          FROM sheets s JOIN data_files d ON s.file_id = d.file_id
          WHERE starts_with(d.file_name, 'TAC_FTs_')) x
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY score DESC, sheet_name DESC, sheet_index DESC) = 1
),
header_cells AS (
    SELECT file_id, sheet_index, col_idx, value,
           regexp_replace(lower(value), '[^a-z0-9]+', '', 'g') AS key
    FROM cells WHERE row_idx = 0 AND kind = 'text'
),
line_headers AS (
    SELECT file_id, sheet_index, target, col_idx
    FROM (SELECT h.file_id, h.sheet_index, a.target, h.col_idx,
                 row_number() OVER (PARTITION BY h.file_id, h.sheet_index, a.target
                                    ORDER BY a.priority, h.col_idx DESC) AS rk
          FROM header_cells h JOIN mapping_aliases a ON a.alias = h.key)
    WHERE rk = 1
),
line_sheets AS (
    SELECT file_id, sheet_index FROM line_headers
    WHERE target IN ('TableID', 'MainCode', 'SubCode', 'RowNumber')
    GROUP BY file_id, sheet_index HAVING count(DISTINCT target) = 4
),
line_rows AS (
    SELECT file_id, sheet_index, row_idx,
           CASE WHEN regexp_full_match(regexp_replace(t_id, '^\s+|\s+$', '', 'g'),
                                       '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(t_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER)
           END AS TableID,
           CASE WHEN regexp_replace(mc, '^\s+|\s+$', '', 'g') <> '' THEN mc END AS MainCode,
           CASE WHEN regexp_replace(sc, '^\s+|\s+$', '', 'g') <> '' THEN sc END AS SubCode,
           CASE WHEN regexp_full_match(regexp_replace(rn, '^\s+|\s+$', '', 'g'),
                                       '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(rn, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER)
           END AS RowNumber,
           CASE WHEN regexp_replace(lbl, '^\s+|\s+$', '', 'g') <> '' THEN lbl END AS line_label
    FROM (SELECT c.file_id, c.sheet_index, c.row_idx,
                 max(CASE WHEN h.target = 'TableID' THEN c.value END) AS t_id,
                 max(CASE WHEN h.target = 'MainCode' THEN c.value END) AS mc,
                 max(CASE WHEN h.target = 'SubCode' THEN c.value END) AS sc,
                 max(CASE WHEN h.target = 'RowNumber' THEN c.value END) AS rn,
                 max(CASE WHEN h.target = 'line_label' THEN c.value END) AS lbl
          FROM cells c
          JOIN line_headers h ON c.file_id = h.file_id AND c.sheet_index = h.sheet_index AND c.col_idx = h.col_idx
          WHERE c.row_idx > 0
          GROUP BY c.file_id, c.sheet_index, c.row_idx)
),
top_lines_ranked AS (
    SELECT fy, sector, TableID, MainCode, SubCode, RowNumber, abs_amount,
           row_number() OVER (PARTITION BY sector ORDER BY abs_amount DESC NULLS LAST,
                              TableID ASC NULLS FIRST, MainCode ASC NULLS FIRST,
                              SubCode ASC NULLS FIRST, RowNumber ASC NULLS FIRST) AS rn
    FROM (SELECT fy, sector, TableID, MainCode, RowNumber, SubCode,
                 CAST(sum(abs(amount)) AS DECIMAL(38, 6)) AS abs_amount
          FROM fact WHERE fy = '2023-24'
          GROUP BY fy, sector, TableID, MainCode, RowNumber, SubCode)
)
