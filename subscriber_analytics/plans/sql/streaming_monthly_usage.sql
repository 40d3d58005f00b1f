SELECT a_subs AS msisdn, substr(activity_date, 1, 6) AS month,
       count(*) FILTER (WHERE call_type = 'MOC') AS calls_out, count(*) FILTER (WHERE call_type = 'SMO') AS sms_out,
       sum(CASE WHEN call_type = 'MOC' THEN (CASE WHEN regexp_full_match(trim(call_duration, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(call_duration, ' ') AS DOUBLE) END) END) AS seconds_out
FROM calls GROUP BY ALL
