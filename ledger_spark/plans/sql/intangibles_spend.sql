SELECT f.fy, f.sector, c.subcode_label, f.SubCode, count(*) AS record_count,
       CAST(sum(f.amount) AS DECIMAL(38, 6)) AS total_amount, CAST(avg(f.amount) AS DOUBLE) AS avg_amount,
       count(DISTINCT f.org_name_raw) AS num_orgs
FROM fact f JOIN code_list c ON c.SubCode = f.SubCode AND c.fy = f.fy
WHERE f.WorkSheetName = 'TAC13 Intangibles'
GROUP BY f.fy, f.sector, c.subcode_label, f.SubCode
