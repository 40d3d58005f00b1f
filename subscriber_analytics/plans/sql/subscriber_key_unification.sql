WITH keys AS (
    SELECT 0 AS t, msisdn AS raw FROM subscribers
    UNION ALL SELECT 1 AS t, msisdn AS raw FROM devices
    UNION ALL SELECT 2 AS t, so_tb AS raw FROM line_status
    UNION ALL SELECT 3 AS t, ma_tb AS raw FROM billing
    UNION ALL SELECT 4 AS t, a_subs AS raw FROM calls
    UNION ALL SELECT 5 AS t, a_subs AS raw FROM data_sessions
    UNION ALL SELECT 6 AS t, a_subs AS raw FROM voice_charges
    UNION ALL SELECT 7 AS t, a_subs AS raw FROM raw_data_charges),
c AS (SELECT t, raw, (CASE WHEN raw IS NULL OR raw = '' THEN NULL WHEN starts_with(replace(raw, '+', ''), '0') THEN '84' || substr(replace(raw, '+', ''), 2) WHEN starts_with(replace(raw, '+', ''), '84') THEN replace(raw, '+', '') ELSE '84' || replace(raw, '+', '') END) AS number FROM keys)
SELECT number, count(DISTINCT raw) AS spellings,
       count(*) FILTER (WHERE t = 0) AS subscribers_rows,
       count(*) FILTER (WHERE t = 1) AS devices_rows,
       count(*) FILTER (WHERE t = 2) AS line_status_rows,
       count(*) FILTER (WHERE t = 3) AS billing_rows,
       count(*) FILTER (WHERE t = 4) AS calls_rows,
       count(*) FILTER (WHERE t = 5) AS data_sessions_rows,
       count(*) FILTER (WHERE t = 6) AS voice_charges_rows,
       count(*) FILTER (WHERE t = 7) AS data_charges_rows
FROM c WHERE number IS NOT NULL GROUP BY number
