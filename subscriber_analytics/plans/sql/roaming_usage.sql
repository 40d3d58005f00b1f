WITH numbered AS (
    SELECT a_subs, activity_date || start_time AS used_at, call_type, CASE WHEN call_type <> 'SMO' THEN call_duration END AS seconds,
           NULL AS bytes
    FROM calls WHERE call_type IN ('MOC', 'MTC', 'SMO')
    UNION ALL
    SELECT a_subs, substr(regexp_replace(begin_date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 1, 14), 'data', NULL, usage
    FROM raw_data_charges
),
spelled AS (
    SELECT replace(a_subs, '+', '') AS s, * FROM numbered WHERE a_subs <> '' AND regexp_full_match(used_at, '[0-9]{14}')
),
used AS (
    SELECT CASE WHEN starts_with(s, '0') THEN '84' || substr(s, 2) WHEN starts_with(s, '84') THEN s ELSE '84' || s END AS number,
           try_strptime(used_at, '%Y%m%d%H%M%S') AS used_at, call_type,
           CASE WHEN regexp_full_match(trim(seconds, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(seconds, ' ') AS DOUBLE) END AS seconds,
           CASE WHEN regexp_full_match(trim(bytes, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(bytes, ' ') AS DOUBLE) END AS bytes
    FROM spelled
),
attached AS (
    SELECT CASE WHEN starts_with(s, '0') THEN '84' || substr(s, 2) WHEN starts_with(s, '84') THEN s ELSE '84' || s END AS number,
           attached_at, max(network) AS network
    FROM (SELECT replace(msisdn, '+', '') AS s, * FROM attachments WHERE msisdn <> '') GROUP BY ALL
)
SELECT used.number, network, strftime(used_at, '%Y%m') AS month,
       count(*) FILTER (WHERE call_type = 'MOC') AS calls_out, count(*) FILTER (WHERE call_type = 'MTC') AS calls_in,
       count(*) FILTER (WHERE call_type = 'SMO') AS sms_out, coalesce(sum(seconds), 0) AS seconds,
       coalesce(sum(bytes), 0) AS data_bytes
FROM used ASOF JOIN attached ON used.number = attached.number AND used.used_at >= attached.attached_at
WHERE NOT starts_with(network, '452')
GROUP BY used.number, network, month
