SELECT f.SubCode, c.subcode_label, f.WorkSheetName, count(*) AS num_records,
       count(DISTINCT f.org_name_raw) AS num_orgs, CAST(sum(f.amount) AS DECIMAL(38, 6)) AS total_amount,
       CAST(avg(f.amount) AS DOUBLE) AS avg_amount
FROM fact f LEFT JOIN code_list c ON c.SubCode = f.SubCode AND c.fy = f.fy
WHERE f.fy = '2023-24' AND f.SubCode IN (SELECT SubCode FROM code_list WHERE (contains(lower(subcode_label), 'consult') OR contains(lower(subcode_label), 'advisory') OR contains(lower(subcode_label), 'professional') OR contains(lower(subcode_label), 'contractor') OR contains(lower(subcode_label), 'outsourc')))
GROUP BY f.SubCode, c.subcode_label, f.WorkSheetName
