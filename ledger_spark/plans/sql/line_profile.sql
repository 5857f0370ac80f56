SELECT count(*) AS total_lines, count(DISTINCT TableID) AS distinct_tables,
       count(DISTINCT MainCode) AS distinct_maincodes, count(DISTINCT SubCode) AS distinct_subcodes,
       count(category_1) AS categorised_lines,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(category_1) / count(*) END AS pct_categorised
FROM line_catalog
