SELECT fy, count(DISTINCT SubCode) AS n_codes FROM code_list GROUP BY fy
