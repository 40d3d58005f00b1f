SELECT substr(activity_date, 1, 6) AS month, b_subs_type AS called_prefix,
       count(*) FILTER (WHERE call_type = 'MOC') AS calls,
       coalesce(sum(CASE WHEN call_type = 'MOC' THEN (CASE WHEN regexp_full_match(trim(call_duration, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(call_duration, ' ') AS DOUBLE) END) END), 0) AS call_seconds,
       count(*) FILTER (WHERE call_type = 'SMO') AS sms, count(DISTINCT a_subs) AS callers,
       coalesce(b_subs_type IN ('8491', '8494', '8488', '84123', '84124', '84125', '84127', '84129'), false) AS on_net
FROM calls WHERE call_type IN ('MOC', 'SMO') GROUP BY ALL
