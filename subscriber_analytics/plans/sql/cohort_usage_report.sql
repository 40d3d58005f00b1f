WITH cohorts AS (
    SELECT msisdn,
           max(CASE WHEN regexp_full_match(substr(registdate, 7, 4) || substr(registdate, 4, 2), '[+-]?[0-9]+')
                    THEN CAST(substr(registdate, 7, 4) || substr(registdate, 4, 2) AS INTEGER) END) AS cohort
    FROM subscribers WHERE substr(registdate, 7, 4) = '2017' GROUP BY msisdn
),
vs AS (SELECT a_subs AS msisdn, substr(activity_date, 1, 6) AS month,
       sum(CASE WHEN call_type = 'SMO' THEN 1 END) AS sms,
       sum(CASE WHEN call_type = 'SMO' AND b_subs_type IN ('8491', '8494', '8488', '84123', '84124', '84125', '84127', '84129') THEN 1 END) AS sms_on_net,
       sum(CASE WHEN call_type = 'SMO' AND b_subs_type NOT IN ('8491', '8494', '8488', '84123', '84124', '84125', '84127', '84129') THEN 1 END) AS sms_off_net,
       sum(CASE WHEN call_type = 'MOC' THEN (CASE WHEN regexp_full_match(trim(call_duration, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(call_duration, ' ') AS DOUBLE) END) END) AS duration,
       sum(CASE WHEN call_type = 'MOC' AND b_subs_type IN ('8491', '8494', '8488', '84123', '84124', '84125', '84127', '84129') THEN (CASE WHEN regexp_full_match(trim(call_duration, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(call_duration, ' ') AS DOUBLE) END) END) AS duration_on_net,
       sum(CASE WHEN call_type = 'MOC' AND b_subs_type NOT IN ('8491', '8494', '8488', '84123', '84124', '84125', '84127', '84129') THEN (CASE WHEN regexp_full_match(trim(call_duration, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(call_duration, ' ') AS DOUBLE) END) END) AS duration_off_net
FROM calls WHERE starts_with(activity_date, '2017') AND call_type IN ('MOC', 'SMO') GROUP BY ALL),
du AS (SELECT a_subs AS msisdn, substr(activity_date, 1, 6) AS month,
       sum((CASE WHEN regexp_full_match(trim(downlink, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(downlink, ' ') AS DOUBLE) END)) AS downlink, sum((CASE WHEN regexp_full_match(trim(uplink, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(uplink, ' ') AS DOUBLE) END)) AS uplink
FROM data_sessions WHERE starts_with(activity_date, '2017') GROUP BY ALL),
v AS (SELECT vs.*, c.cohort FROM vs JOIN cohorts c USING (msisdn)),
d AS (SELECT du.*, c.cohort FROM du JOIN cohorts c USING (msisdn)),
u AS (SELECT coalesce(v.msisdn, d.msisdn) AS msisdn, coalesce(v.cohort, d.cohort) AS cohort,
       coalesce(v.month, d.month) AS month, v.sms, v.sms_on_net, v.sms_off_net, v.duration, v.duration_on_net,
       v.duration_off_net, d.downlink, d.uplink
FROM v FULL OUTER JOIN d ON v.msisdn = d.msisdn AND v.cohort = d.cohort AND v.month = d.month),
sizes AS (SELECT cohort, count(msisdn) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT u.cohort, u.month, s.cohort_size, s.cohort_size - count(DISTINCT u.msisdn) AS inactive,
       count(DISTINCT u.msisdn) AS active, sum(sms) AS sms, sum(sms_on_net) AS sms_on_net,
       sum(sms_off_net) AS sms_off_net, sum(duration) AS duration, sum(duration_on_net) AS duration_on_net,
       sum(duration_off_net) AS duration_off_net, sum(downlink) AS downlink, sum(uplink) AS uplink
FROM u JOIN sizes s ON u.cohort = s.cohort
WHERE u.cohort IS NOT NULL GROUP BY u.cohort, u.month, s.cohort_size ORDER BY u.cohort, u.month
