WITH pieces AS (
    SELECT a_subs, regexp_replace(begin_date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS day,
           regexp_replace(unnest(string_split(balances_info, ']')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS piece
    FROM raw_data_charges
),
entries AS (
    SELECT a_subs, CASE WHEN length(day) >= 8 THEN substr(day, 1, 6) ELSE '201700' END AS month,
           replace(regexp_replace(string_split(piece, '~')[1], '[\x00-\x20]+$', ''), '[', '') AS account,
           regexp_replace(string_split(piece, '~')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
    FROM pieces WHERE piece <> ''
),
read AS (
    SELECT *, CASE WHEN regexp_full_match(text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(text AS DOUBLE) END AS value
    FROM entries
)
SELECT month, account,
       CASE account WHEN '1' THEN 'core_balance' WHEN '2' THEN 'voice_and_sms_on_net' WHEN '162' THEN 'on_net_credit'
                    WHEN '4' THEN 'sms_on_net_currency' WHEN '142' THEN 'data_currency' WHEN '62' THEN 'voice_on_net_seconds'
       END AS account_name,
       count(*) AS entries, count(*) FILTER (WHERE value IS NULL) AS unreadable, sum(value) AS amount,
       count(DISTINCT a_subs) AS subscribers
FROM read GROUP BY ALL
