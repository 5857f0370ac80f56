SELECT years_present, count(*) AS n_codes
FROM (SELECT SubCode, count(DISTINCT fy) AS years_present FROM code_list WHERE SubCode IS NOT NULL GROUP BY SubCode)
GROUP BY years_present
