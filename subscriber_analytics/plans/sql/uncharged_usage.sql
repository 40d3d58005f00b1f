WITH edge AS (SELECT array_to_string(list_transform(range(0, 33), lambda x: chr(x::INTEGER)), '') AS blanks),
charged_days AS (
  SELECT r.*, CASE WHEN length(trim(begin_date, blanks)) >= 8 THEN substr(trim(begin_date, blanks), 1, 8) ELSE '20170000' END AS day
  FROM raw_data_charges r, edge
), records AS (
  SELECT a_subs, activity_date AS day, CASE call_type WHEN 'MOC' THEN 'call' WHEN 'SMO' THEN 'sms' END AS service, '1' AS used, '0' AS used_too, '0' AS charged FROM calls
  UNION ALL SELECT a_subs, activity_date, CASE activity_type WHEN 'OutgoingCallAttempt' THEN 'call' WHEN 'Cap3OriginatingSms' THEN 'sms' END, '0', '0', '1' FROM voice_charges
  UNION ALL SELECT a_subs, activity_date, 'data', downlink, uplink, '0' FROM data_sessions
  UNION ALL SELECT a_subs, day, 'data', '0', '0', usage FROM charged_days
), amounts AS (
  SELECT replace(a_subs, '+', '') AS spelled, day, service,
    list_transform([used, used_too, charged], lambda x: CASE WHEN regexp_full_match(trim(x, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(x, ' ') AS DOUBLE) ELSE 0 END) AS n
  FROM records WHERE a_subs <> '' AND service IS NOT NULL
), daily AS (
  SELECT CASE WHEN spelled LIKE '0%' THEN '84' || substr(spelled, 2) WHEN spelled LIKE '84%' THEN spelled ELSE '84' || spelled END AS number,
    day, service, sum(n[1] + n[2]) AS used, sum(n[3]) AS charged
  FROM amounts GROUP BY ALL
)
SELECT number, substr(day, 1, 6) AS month, service, sum(used) AS used, sum(charged) AS charged,
  sum(greatest(used - charged, 0)) AS uncharged, sum(greatest(charged - used, 0)) AS unused
FROM daily GROUP BY ALL
