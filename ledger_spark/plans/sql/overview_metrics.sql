WITH o AS (
    SELECT count(DISTINCT fy) AS unique_years, count(DISTINCT sector) AS unique_sectors,
           count(DISTINCT org_name_raw) AS unique_orgs, count(DISTINCT WorkSheetName) AS unique_worksheets,
           count(DISTINCT MainCode) AS unique_maincodes, count(DISTINCT SubCode) AS unique_subcodes,
           count(*) AS total_records, count(amount) AS non_null_amounts,
           CAST(sum(amount) AS DECIMAL(38, 6)) AS total_amount, CAST(avg(amount) AS DOUBLE) AS avg_amount
    FROM fact)
SELECT 'unique_years' AS metric, CAST(unique_years AS VARCHAR) AS value FROM o
UNION ALL SELECT 'unique_sectors', CAST(unique_sectors AS VARCHAR) FROM o
UNION ALL SELECT 'unique_orgs', CAST(unique_orgs AS VARCHAR) FROM o
UNION ALL SELECT 'unique_worksheets', CAST(unique_worksheets AS VARCHAR) FROM o
UNION ALL SELECT 'unique_maincodes', CAST(unique_maincodes AS VARCHAR) FROM o
UNION ALL SELECT 'unique_subcodes', CAST(unique_subcodes AS VARCHAR) FROM o
UNION ALL SELECT 'total_records', CAST(total_records AS VARCHAR) FROM o
UNION ALL SELECT 'non_null_amounts', CAST(non_null_amounts AS VARCHAR) FROM o
UNION ALL SELECT 'total_amount', CAST(total_amount AS VARCHAR) FROM o
UNION ALL SELECT 'avg_amount', CAST(CAST(round(avg_amount, 6) AS DECIMAL(38, 6)) AS VARCHAR) FROM o
