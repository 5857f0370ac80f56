WITH r AS (
    SELECT c.file_id, c.sheet_index, c.row_idx, string_agg(c.value, ' ' ORDER BY c.col_idx) AS txt
    FROM cells c JOIN form_sheets f ON c.file_id = f.file_id AND c.sheet_index = f.sheet_index
    WHERE c.row_idx < 30
    GROUP BY c.file_id, c.sheet_index, c.row_idx),
scored AS (
    SELECT *, CAST(contains(n, 'table') AS INTEGER) + CAST(contains(n, 'tableid') AS INTEGER)
            + CAST(contains(n, 'main') AS INTEGER) + CAST(contains(n, 'maincode') AS INTEGER)
            + CAST(contains(n, 'sub') AS INTEGER) + CAST(contains(n, 'subcode') AS INTEGER)
            + CAST(contains(n, 'row') AS INTEGER) + CAST(contains(n, 'rownumber') AS INTEGER)
            + CAST(contains(n, 'description') AS INTEGER) AS score
    FROM (SELECT *, regexp_replace(lower(txt), '[^a-z0-9]+', '', 'g') AS n FROM r))
SELECT file_id, sheet_index, row_idx AS header_row, CAST(score AS INTEGER) AS score, substring(txt, 1, 160) AS preview
FROM scored
QUALIFY row_number() OVER (PARTITION BY file_id, sheet_index ORDER BY score DESC, row_idx) = 1 AND score >= 3
