SELECT fy, sector, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38, 6)) AS total_amount
FROM (
    SELECT f.fy, f.sector, c.subcode_label, c.WorkSheetName, count(*) AS record_count,
           CAST(sum(f.amount) AS DECIMAL(38, 6)) AS total_amount, CAST(avg(f.amount) AS DOUBLE) AS avg_amount,
           count(DISTINCT f.org_name_raw) AS num_orgs
    FROM fact f JOIN code_list c ON c.SubCode = f.SubCode AND c.fy = f.fy
    WHERE f.SubCode IN (SELECT SubCode FROM code_list WHERE (contains(lower(subcode_label), 'it ') OR contains(lower(subcode_label), ' it') OR contains(lower(subcode_label), 'digital') OR contains(lower(subcode_label), 'technology') OR contains(lower(subcode_label), 'information') OR contains(lower(subcode_label), 'computer') OR contains(lower(subcode_label), 'software') OR contains(lower(subcode_label), 'hardware') OR contains(lower(subcode_label), 'system')))
    GROUP BY f.fy, f.sector, c.subcode_label, c.WorkSheetName
) GROUP BY fy, sector
