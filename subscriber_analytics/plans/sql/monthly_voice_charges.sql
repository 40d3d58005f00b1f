SELECT a_subs AS msisdn, substr(activity_date, 1, 6) AS month,
       sum(core) AS voice_core,
       sum(CASE WHEN activity_type = 'OutgoingCallAttempt' THEN core ELSE 0.0 END) AS call_core,
       sum(CASE WHEN activity_type = 'Cap3OriginatingSms' THEN core ELSE 0.0 END) AS sms_core,
       sum(CASE WHEN activity_type IS NOT NULL AND activity_type NOT IN ('OutgoingCallAttempt', 'Cap3OriginatingSms')
                THEN core ELSE 0.0 END) AS voice_other_core,
       sum(CASE WHEN activity_type = 'OutgoingCallAttempt' THEN promo ELSE 0.0 END) AS call_promo,
       sum(CASE WHEN activity_type = 'Cap3OriginatingSms' THEN promo ELSE 0.0 END) AS sms_promo
FROM (SELECT *, (CASE WHEN regexp_full_match(trim(core_balance, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(core_balance, ' ') AS DOUBLE) END) AS core, (CASE WHEN regexp_full_match(trim(voice_and_sms_on_net, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(voice_and_sms_on_net, ' ') AS DOUBLE) END) AS promo FROM voice_charges)
GROUP BY ALL
