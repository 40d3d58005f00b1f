SELECT a_subs AS msisdn, min(v) AS min_downlink, max(v) AS max_downlink
FROM (SELECT a_subs, CASE WHEN NOT isnan((CASE WHEN regexp_full_match(trim(downlink, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(downlink, ' ') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(trim(downlink, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(downlink, ' ') AS DOUBLE) END) END AS v FROM data_sessions)
GROUP BY ALL
