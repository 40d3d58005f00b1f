SELECT month, sms, sms_on_net, sms_off_net, seconds, seconds_on_net, seconds_off_net,
       CASE WHEN sms_on_net + sms_off_net <> 0 THEN sms_on_net / (sms_on_net + sms_off_net) END AS sms_on_net_share,
       CASE WHEN seconds_on_net + seconds_off_net <> 0 THEN seconds_on_net / (seconds_on_net + seconds_off_net) END
           AS seconds_on_net_share
FROM (SELECT substr(activity_date, 1, 6) AS month,
             count(*) FILTER (WHERE call_type = 'SMO') AS sms,
             count(*) FILTER (WHERE call_type = 'SMO' AND b_subs_type IN ('8491', '8494', '8488', '84123', '84124', '84125', '84127', '84129')) AS sms_on_net,
             count(*) FILTER (WHERE call_type = 'SMO' AND b_subs_type NOT IN ('8491', '8494', '8488', '84123', '84124', '84125', '84127', '84129')) AS sms_off_net,
             coalesce(sum((CASE WHEN regexp_full_match(trim(call_duration, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(call_duration, ' ') AS DOUBLE) END)) FILTER (WHERE call_type = 'MOC'), 0) AS seconds,
             coalesce(sum((CASE WHEN regexp_full_match(trim(call_duration, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(call_duration, ' ') AS DOUBLE) END)) FILTER (WHERE call_type = 'MOC' AND b_subs_type IN ('8491', '8494', '8488', '84123', '84124', '84125', '84127', '84129')), 0)
                 AS seconds_on_net,
             coalesce(sum((CASE WHEN regexp_full_match(trim(call_duration, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(call_duration, ' ') AS DOUBLE) END)) FILTER (WHERE call_type = 'MOC' AND b_subs_type NOT IN ('8491', '8494', '8488', '84123', '84124', '84125', '84127', '84129')), 0)
                 AS seconds_off_net
      FROM calls GROUP BY ALL)
