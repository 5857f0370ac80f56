SELECT fy, sector, TableID, MainCode, SubCode, RowNumber, abs_amount, rn
FROM top_lines_ranked WHERE rn <= 750
