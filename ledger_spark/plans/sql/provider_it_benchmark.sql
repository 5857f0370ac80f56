SELECT *, CASE WHEN it_share IS NOT NULL
               THEN CAST(rank() OVER (PARTITION BY fy, sector ORDER BY it_share DESC NULLS LAST) AS INTEGER) END AS it_rank
FROM (SELECT fy, sector, provider_id, opex_amount, it_amount,
             CASE WHEN opex_amount <> 0 THEN CAST(it_amount AS DOUBLE) / CAST(opex_amount AS DOUBLE) END AS it_share
      FROM (SELECT f.fy, f.sector, p.provider_id,
                   CAST(coalesce(sum(f.amount), 0) AS DECIMAL(38, 6)) AS opex_amount,
                   CAST(coalesce(sum(f.amount) FILTER (WHERE i.SubCode IS NOT NULL), 0) AS DECIMAL(38, 6)) AS it_amount
            FROM fact f
            JOIN (SELECT sector, org_name_raw, min(provider_id) AS provider_id FROM provider_register
                  GROUP BY ALL HAVING count(DISTINCT provider_id) = 1) p
              ON p.sector = f.sector AND p.org_name_raw = f.org_name_raw
            LEFT JOIN (SELECT DISTINCT SubCode FROM code_list
                       WHERE regexp_matches(lower(subcode_label), 'it | it|digital|technology|information|computer|software|hardware|system')) i
              ON i.SubCode = f.SubCode
            WHERE regexp_replace(lower(f.WorkSheetName), '[^a-z0-9]+', '', 'g') = 'tac08opexp'
            GROUP BY f.fy, f.sector, p.provider_id))
