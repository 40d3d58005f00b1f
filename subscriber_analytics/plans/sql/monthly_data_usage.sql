SELECT a_subs AS msisdn, substr(activity_date, 1, 6) AS month,
       sum((CASE WHEN regexp_full_match(trim(downlink, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(downlink, ' ') AS DOUBLE) END)) AS downlink, sum((CASE WHEN regexp_full_match(trim(uplink, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(uplink, ' ') AS DOUBLE) END)) AS uplink
FROM data_sessions WHERE starts_with(activity_date, '2017') GROUP BY ALL
