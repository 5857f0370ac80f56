SELECT count(DISTINCT fy) AS unique_years, count(DISTINCT sector) AS unique_sectors,
       count(DISTINCT org_name_raw) AS unique_orgs, count(DISTINCT WorkSheetName) AS unique_worksheets,
       count(DISTINCT MainCode) AS unique_maincodes, count(DISTINCT SubCode) AS unique_subcodes,
       count(*) AS total_records, count(amount) AS non_null_amounts,
       CAST(sum(amount) AS DECIMAL(38, 6)) AS total_amount, CAST(avg(amount) AS DOUBLE) AS avg_amount
FROM fact
