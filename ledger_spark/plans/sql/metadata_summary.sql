WITH per_code AS (
    SELECT SubCode, count(DISTINCT fy) AS n FROM code_list WHERE SubCode IS NOT NULL GROUP BY SubCode)
SELECT (SELECT count(*) FROM provider_register) AS total_providers,
       (SELECT count(DISTINCT SubCode) FROM code_list) AS total_subcodes,
       (SELECT count(*) FROM line_catalog) AS total_lines,
       (SELECT count(DISTINCT fy) FROM code_list) AS financial_years,
       (SELECT count(DISTINCT WorkSheetName) FROM code_list) AS worksheets,
       (SELECT count(*) FROM per_code WHERE n = (SELECT count(DISTINCT fy) FROM code_list)) AS stable_subcodes,
       (SELECT count(*) FROM per_code WHERE n = 1) AS volatile_subcodes
