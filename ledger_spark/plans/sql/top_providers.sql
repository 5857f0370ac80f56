SELECT sector, org_name_raw, org_name_canonical, "rows", first_fy_seen, last_fy_seen
FROM provider_register
ORDER BY "rows" DESC NULLS LAST, sector ASC NULLS FIRST, org_name_raw ASC NULLS FIRST LIMIT 10
