WITH d AS (
    SELECT a_subs AS msisdn, (CASE WHEN regexp_full_match(trim(call_duration, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(call_duration, ' ') AS DOUBLE) END) AS secs,
           CASE WHEN regexp_full_match(activity_date, '[0-9]{8}') AND CAST(substr(activity_date, 1, 4) AS INTEGER) >= 1
                THEN make_date(CAST(substr(activity_date, 1, 4) AS INTEGER), 1, 1)
                     + to_months(CAST(substr(activity_date, 5, 2) AS INTEGER) - 1)
                     + to_days(CAST(substr(activity_date, 7, 2) AS INTEGER) - 1) END AS day
    FROM calls WHERE call_type = 'MOC')
SELECT msisdn, sum(secs) FILTER (WHERE day IS NOT NULL AND dayofweek(day) NOT IN (0, 6)) AS weekday_seconds,
       sum(secs) FILTER (WHERE dayofweek(day) IN (0, 6)) AS weekend_seconds
FROM d GROUP BY msisdn
