WITH pairs AS (
    SELECT DISTINCT fy, SubCode FROM code_list WHERE fy IS NOT NULL AND SubCode IS NOT NULL),
years AS (SELECT fy, row_number() OVER (ORDER BY fy) AS idx FROM (SELECT DISTINCT fy FROM pairs)),
cur AS (SELECT y.idx, p.SubCode FROM pairs p JOIN years y ON p.fy = y.fy)
SELECT y.fy,
       (SELECT count(*) FROM cur c WHERE c.idx = y.idx) AS total_codes,
       (SELECT count(*) FROM cur c WHERE c.idx = y.idx
          AND NOT EXISTS (SELECT 1 FROM cur d WHERE d.idx = y.idx - 1 AND d.SubCode = c.SubCode)) AS new_codes,
       (SELECT count(*) FROM cur d WHERE d.idx = y.idx - 1
          AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.idx = y.idx AND c.SubCode = d.SubCode)) AS removed_codes
FROM years y
