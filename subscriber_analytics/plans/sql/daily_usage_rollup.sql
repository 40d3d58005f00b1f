SELECT msisdn, day, sum(is_call) AS calls_out, sum(is_sms) AS sms_out, sum(secs) AS seconds_out,
       sum(down) AS downlink, sum(up) AS uplink
FROM (SELECT a_subs AS msisdn, activity_date AS day, CASE WHEN call_type = 'MOC' THEN 1 ELSE 0 END AS is_call,
             CASE WHEN call_type = 'SMO' THEN 1 ELSE 0 END AS is_sms,
             CASE WHEN call_type = 'MOC' THEN (CASE WHEN regexp_full_match(trim(call_duration, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(call_duration, ' ') AS DOUBLE) END) END AS secs, NULL::DOUBLE AS down, NULL::DOUBLE AS up
      FROM calls
      UNION ALL
      SELECT a_subs, activity_date, 0, 0, NULL, (CASE WHEN regexp_full_match(trim(downlink, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(downlink, ' ') AS DOUBLE) END), (CASE WHEN regexp_full_match(trim(uplink, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(uplink, ' ') AS DOUBLE) END) FROM data_sessions)
GROUP BY ALL
