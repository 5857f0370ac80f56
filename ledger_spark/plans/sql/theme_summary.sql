WITH it AS (
    SELECT fy, coalesce(sum(total_amount), 0) AS v FROM (
        SELECT f.fy, f.sector, c.subcode_label, c.WorkSheetName, count(*) AS record_count,
               CAST(sum(f.amount) AS DECIMAL(38, 6)) AS total_amount, CAST(avg(f.amount) AS DOUBLE) AS avg_amount,
               count(DISTINCT f.org_name_raw) AS num_orgs
        FROM fact f JOIN code_list c ON c.SubCode = f.SubCode AND c.fy = f.fy
        WHERE f.SubCode IN (SELECT SubCode FROM code_list WHERE (contains(lower(subcode_label), 'it ') OR contains(lower(subcode_label), ' it') OR contains(lower(subcode_label), 'digital') OR contains(lower(subcode_label), 'technology') OR contains(lower(subcode_label), 'information') OR contains(lower(subcode_label), 'computer') OR contains(lower(subcode_label), 'software') OR contains(lower(subcode_label), 'hardware') OR contains(lower(subcode_label), 'system')))
        GROUP BY f.fy, f.sector, c.subcode_label, c.WorkSheetName
    ) GROUP BY fy),
intangibles AS (
    SELECT fy, coalesce(sum(total_amount), 0) AS v FROM (
        SELECT f.fy, f.sector, c.subcode_label, f.SubCode, count(*) AS record_count,
               CAST(sum(f.amount) AS DECIMAL(38, 6)) AS total_amount, CAST(avg(f.amount) AS DOUBLE) AS avg_amount,
               count(DISTINCT f.org_name_raw) AS num_orgs
        FROM fact f JOIN code_list c ON c.SubCode = f.SubCode AND c.fy = f.fy
        WHERE f.WorkSheetName = 'TAC13 Intangibles'
        GROUP BY f.fy, f.sector, c.subcode_label, f.SubCode
    ) GROUP BY fy),
consultancy AS (
    SELECT fy, coalesce(sum(total_amount), 0) AS v FROM (
        SELECT f.fy, f.sector, c.subcode_label, c.WorkSheetName, count(*) AS record_count,
               CAST(sum(f.amount) AS DECIMAL(38, 6)) AS total_amount, CAST(avg(f.amount) AS DOUBLE) AS avg_amount,
               count(DISTINCT f.org_name_raw) AS num_orgs
        FROM fact f JOIN code_list c ON c.SubCode = f.SubCode AND c.fy = f.fy
        WHERE f.SubCode IN (SELECT SubCode FROM code_list WHERE (contains(lower(subcode_label), 'consult') OR contains(lower(subcode_label), 'advisory') OR contains(lower(subcode_label), 'professional')))
        GROUP BY f.fy, f.sector, c.subcode_label, c.WorkSheetName
    ) GROUP BY fy)
SELECT g.fy, CAST(coalesce(i.v, 0) AS DECIMAL(38, 6)) AS it_spend,
       CAST(g.v AS DECIMAL(38, 6)) AS intangibles_value,
       CAST(coalesce(c.v, 0) AS DECIMAL(38, 6)) AS consultancy_spend
FROM intangibles g LEFT JOIN it i ON i.fy = g.fy LEFT JOIN consultancy c ON c.fy = g.fy
