SELECT f.SubCode, c.subcode_label, count(*) AS num_records,
       count(DISTINCT f.org_name_raw) AS num_orgs, CAST(sum(f.amount) AS DECIMAL(38, 6)) AS total_amount,
       CAST(avg(f.amount) AS DOUBLE) AS avg_amount
FROM fact f LEFT JOIN code_list c ON c.SubCode = f.SubCode AND c.fy = f.fy
WHERE f.fy = '2023-24' AND f.WorkSheetName = 'TAC13 Intangibles'
GROUP BY f.SubCode, c.subcode_label
ORDER BY total_amount DESC NULLS LAST, f.SubCode ASC NULLS FIRST, c.subcode_label ASC NULLS FIRST
LIMIT 20
