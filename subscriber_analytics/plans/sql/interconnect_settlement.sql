SELECT network, month, minutes_out, minutes_in, sms_out, sms_in,
       minutes_out * price_per_minute + sms_out * price_per_sms AS cost,
       minutes_in * price_per_minute + sms_in * price_per_sms AS revenue,
       minutes_in * price_per_minute + sms_in * price_per_sms - minutes_out * price_per_minute - sms_out * price_per_sms AS balance
FROM (SELECT b_subs_type AS network, substr(activity_date, 1, 6) AS month,
             coalesce(sum(seconds) FILTER (WHERE call_type = 'MOC'), 0) / 60 AS minutes_out,
             coalesce(sum(seconds) FILTER (WHERE call_type = 'MTC'), 0) / 60 AS minutes_in,
             count(*) FILTER (WHERE call_type = 'SMO') AS sms_out,
             count(*) FILTER (WHERE call_type = 'SMT') AS sms_in
      FROM (SELECT *, CASE WHEN regexp_full_match(trim(call_duration, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                           THEN CAST(trim(call_duration, ' ') AS DOUBLE) END AS seconds FROM calls)
      WHERE call_type IN ('MOC', 'MTC', 'SMO', 'SMT')
        AND b_subs_type NOT IN ('8491', '8494', '8488', '84123', '84124', '84125', '84127', '84129')
      GROUP BY ALL) LEFT JOIN tariffs USING (network, month)
