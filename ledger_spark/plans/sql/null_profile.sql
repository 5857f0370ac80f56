SELECT table_name, column_name, null_count, null_percentage,
       CASE WHEN null_percentage < 1 THEN 'pass' ELSE 'warning' END AS status
FROM (
SELECT 'fact' AS table_name, 'org_name_raw' AS column_name, count(*) FILTER (WHERE "org_name_raw" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "org_name_raw" IS NULL) / count(*) END AS null_percentage
FROM fact
UNION ALL
SELECT 'fact' AS table_name, 'WorkSheetName' AS column_name, count(*) FILTER (WHERE "WorkSheetName" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "WorkSheetName" IS NULL) / count(*) END AS null_percentage
FROM fact
UNION ALL
SELECT 'fact' AS table_name, 'TableID' AS column_name, count(*) FILTER (WHERE "TableID" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "TableID" IS NULL) / count(*) END AS null_percentage
FROM fact
UNION ALL
SELECT 'fact' AS table_name, 'MainCode' AS column_name, count(*) FILTER (WHERE "MainCode" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "MainCode" IS NULL) / count(*) END AS null_percentage
FROM fact
UNION ALL
SELECT 'fact' AS table_name, 'RowNumber' AS column_name, count(*) FILTER (WHERE "RowNumber" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "RowNumber" IS NULL) / count(*) END AS null_percentage
FROM fact
UNION ALL
SELECT 'fact' AS table_name, 'SubCode' AS column_name, count(*) FILTER (WHERE "SubCode" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "SubCode" IS NULL) / count(*) END AS null_percentage
FROM fact
UNION ALL
SELECT 'fact' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE "amount" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "amount" IS NULL) / count(*) END AS null_percentage
FROM fact
UNION ALL
SELECT 'fact' AS table_name, 'fy' AS column_name, count(*) FILTER (WHERE "fy" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "fy" IS NULL) / count(*) END AS null_percentage
FROM fact
UNION ALL
SELECT 'fact' AS table_name, 'sector' AS column_name, count(*) FILTER (WHERE "sector" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "sector" IS NULL) / count(*) END AS null_percentage
FROM fact
UNION ALL
SELECT 'fact' AS table_name, 'source_file' AS column_name, count(*) FILTER (WHERE "source_file" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "source_file" IS NULL) / count(*) END AS null_percentage
FROM fact
UNION ALL
SELECT 'fact' AS table_name, 'schema_version' AS column_name, count(*) FILTER (WHERE "schema_version" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "schema_version" IS NULL) / count(*) END AS null_percentage
FROM fact
UNION ALL
SELECT 'code_list' AS table_name, 'fy' AS column_name, count(*) FILTER (WHERE "fy" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "fy" IS NULL) / count(*) END AS null_percentage
FROM code_list
UNION ALL
SELECT 'code_list' AS table_name, 'WorkSheetName' AS column_name, count(*) FILTER (WHERE "WorkSheetName" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "WorkSheetName" IS NULL) / count(*) END AS null_percentage
FROM code_list
UNION ALL
SELECT 'code_list' AS table_name, 'SubCode' AS column_name, count(*) FILTER (WHERE "SubCode" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "SubCode" IS NULL) / count(*) END AS null_percentage
FROM code_list
UNION ALL
SELECT 'code_list' AS table_name, 'subcode_label' AS column_name, count(*) FILTER (WHERE "subcode_label" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "subcode_label" IS NULL) / count(*) END AS null_percentage
FROM code_list
UNION ALL
SELECT 'code_list' AS table_name, 'source_file' AS column_name, count(*) FILTER (WHERE "source_file" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "source_file" IS NULL) / count(*) END AS null_percentage
FROM code_list
UNION ALL
SELECT 'code_list' AS table_name, 'TableID' AS column_name, count(*) FILTER (WHERE "TableID" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "TableID" IS NULL) / count(*) END AS null_percentage
FROM code_list
UNION ALL
SELECT 'provider_register' AS table_name, 'sector' AS column_name, count(*) FILTER (WHERE "sector" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "sector" IS NULL) / count(*) END AS null_percentage
FROM provider_register
UNION ALL
SELECT 'provider_register' AS table_name, 'org_name_raw' AS column_name, count(*) FILTER (WHERE "org_name_raw" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "org_name_raw" IS NULL) / count(*) END AS null_percentage
FROM provider_register
UNION ALL
SELECT 'provider_register' AS table_name, 'first_fy_seen' AS column_name, count(*) FILTER (WHERE "first_fy_seen" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "first_fy_seen" IS NULL) / count(*) END AS null_percentage
FROM provider_register
UNION ALL
SELECT 'provider_register' AS table_name, 'last_fy_seen' AS column_name, count(*) FILTER (WHERE "last_fy_seen" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "last_fy_seen" IS NULL) / count(*) END AS null_percentage
FROM provider_register
UNION ALL
SELECT 'provider_register' AS table_name, 'rows' AS column_name, count(*) FILTER (WHERE "rows" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "rows" IS NULL) / count(*) END AS null_percentage
FROM provider_register
UNION ALL
SELECT 'provider_register' AS table_name, 'provider_id' AS column_name, count(*) FILTER (WHERE "provider_id" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "provider_id" IS NULL) / count(*) END AS null_percentage
FROM provider_register
UNION ALL
SELECT 'provider_register' AS table_name, 'org_name_canonical' AS column_name, count(*) FILTER (WHERE "org_name_canonical" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "org_name_canonical" IS NULL) / count(*) END AS null_percentage
FROM provider_register
UNION ALL
SELECT 'line_catalog' AS table_name, 'TableID' AS column_name, count(*) FILTER (WHERE "TableID" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "TableID" IS NULL) / count(*) END AS null_percentage
FROM line_catalog
UNION ALL
SELECT 'line_catalog' AS table_name, 'MainCode' AS column_name, count(*) FILTER (WHERE "MainCode" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "MainCode" IS NULL) / count(*) END AS null_percentage
FROM line_catalog
UNION ALL
SELECT 'line_catalog' AS table_name, 'SubCode' AS column_name, count(*) FILTER (WHERE "SubCode" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "SubCode" IS NULL) / count(*) END AS null_percentage
FROM line_catalog
UNION ALL
SELECT 'line_catalog' AS table_name, 'RowNumber' AS column_name, count(*) FILTER (WHERE "RowNumber" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "RowNumber" IS NULL) / count(*) END AS null_percentage
FROM line_catalog
UNION ALL
SELECT 'line_catalog' AS table_name, 'line_label' AS column_name, count(*) FILTER (WHERE "line_label" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "line_label" IS NULL) / count(*) END AS null_percentage
FROM line_catalog
UNION ALL
SELECT 'line_catalog' AS table_name, 'category_1' AS column_name, count(*) FILTER (WHERE "category_1" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "category_1" IS NULL) / count(*) END AS null_percentage
FROM line_catalog
UNION ALL
SELECT 'line_catalog' AS table_name, 'category_2' AS column_name, count(*) FILTER (WHERE "category_2" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "category_2" IS NULL) / count(*) END AS null_percentage
FROM line_catalog
UNION ALL
SELECT 'line_catalog' AS table_name, 'is_digital_data_it' AS column_name, count(*) FILTER (WHERE "is_digital_data_it" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "is_digital_data_it" IS NULL) / count(*) END AS null_percentage
FROM line_catalog
UNION ALL
SELECT 'line_catalog' AS table_name, 'notes' AS column_name, count(*) FILTER (WHERE "notes" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "notes" IS NULL) / count(*) END AS null_percentage
FROM line_catalog
)
