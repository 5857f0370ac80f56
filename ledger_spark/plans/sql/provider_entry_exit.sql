SELECT y.fy,
       (SELECT count(*) FROM provider_register p WHERE p.first_fy_seen = y.fy) AS entered,
       (SELECT count(*) FROM provider_register p WHERE p.last_fy_seen = y.fy) AS exited
FROM (SELECT first_fy_seen AS fy FROM provider_register WHERE first_fy_seen IS NOT NULL
      UNION SELECT last_fy_seen FROM provider_register WHERE last_fy_seen IS NOT NULL) y
