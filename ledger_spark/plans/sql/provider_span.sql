SELECT min(first_fy_seen) AS earliest_fy, max(last_fy_seen) AS latest_fy,
       count(*) FILTER (WHERE first_fy_seen = '2017-18' AND last_fy_seen = '2023-24') AS spans_full_range
FROM provider_register
