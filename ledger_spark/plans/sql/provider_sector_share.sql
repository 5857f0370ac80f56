SELECT sector, count(*) AS providers,
       100.0::DOUBLE * count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS pct
FROM provider_register GROUP BY sector
