SELECT a_subs AS msisdn, substr(activity_date, 1, 6) AS month,
       sum(CASE WHEN call_type = 'SMO' THEN 1 END) AS sms,
       sum(CASE WHEN call_type = 'SMO' AND b_subs_type IN ('8491', '8494', '8488', '84123', '84124', '84125', '84127', '84129') THEN 1 END) AS sms_on_net,
       sum(CASE WHEN call_type = 'SMO' AND b_subs_type NOT IN ('8491', '8494', '8488', '84123', '84124', '84125', '84127', '84129') THEN 1 END) AS sms_off_net,
       sum(CASE WHEN call_type = 'MOC' THEN (CASE WHEN regexp_full_match(trim(call_duration, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(call_duration, ' ') AS DOUBLE) END) END) AS duration,
       sum(CASE WHEN call_type = 'MOC' AND b_subs_type IN ('8491', '8494', '8488', '84123', '84124', '84125', '84127', '84129') THEN (CASE WHEN regexp_full_match(trim(call_duration, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(call_duration, ' ') AS DOUBLE) END) END) AS duration_on_net,
       sum(CASE WHEN call_type = 'MOC' AND b_subs_type NOT IN ('8491', '8494', '8488', '84123', '84124', '84125', '84127', '84129') THEN (CASE WHEN regexp_full_match(trim(call_duration, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(call_duration, ' ') AS DOUBLE) END) END) AS duration_off_net
FROM calls WHERE starts_with(activity_date, '2017') AND call_type IN ('MOC', 'SMO') GROUP BY ALL
