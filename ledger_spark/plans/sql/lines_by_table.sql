SELECT TableID, count(*) AS lines,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM line_catalog) AS pct
FROM line_catalog WHERE TableID IS NOT NULL GROUP BY TableID
