SELECT DISTINCT TableID, MainCode, SubCode, RowNumber,
       CAST(NULL AS VARCHAR) AS line_label, CAST(NULL AS VARCHAR) AS category_1,
       CAST(NULL AS VARCHAR) AS category_2, CAST(NULL AS VARCHAR) AS is_digital_data_it,
       CAST(NULL AS VARCHAR) AS notes
FROM top_lines_ranked WHERE rn <= 750
