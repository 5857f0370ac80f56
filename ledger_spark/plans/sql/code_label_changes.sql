SELECT SubCode, fy, prev_fy, labels, prev_labels
FROM (
    SELECT SubCode, fy, labels,
           lag(fy) OVER (PARTITION BY SubCode ORDER BY fy) AS prev_fy,
           lag(labels) OVER (PARTITION BY SubCode ORDER BY fy) AS prev_labels
    FROM (SELECT SubCode, fy,
                 coalesce(list_sort(list(DISTINCT label) FILTER (WHERE label <> '')), []::VARCHAR[]) AS labels
          FROM (SELECT SubCode, fy, regexp_replace(subcode_label, '^\s+|\s+$', '', 'g') AS label
                FROM code_list WHERE SubCode IS NOT NULL AND fy IS NOT NULL) c
          GROUP BY SubCode, fy) per
) c
WHERE prev_fy IS NOT NULL AND labels <> prev_labels
