WITH pieces AS (
    SELECT r.rid, p.idx, trim(p.piece, chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||' ') AS s
    FROM (SELECT row_number() OVER () AS rid, balances_info FROM raw_data_charges) r,
         LATERAL (SELECT unnest(string_split(coalesce(r.balances_info, ''), ']')) AS piece,
                         generate_subscripts(string_split(coalesce(r.balances_info, ''), ']'), 1) AS idx) p
),
tagged AS (
    SELECT rid, idx, s,
           replace(trim(string_split(s, '~')[1], chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||' '), '[', '') AS account,
           trim(string_split(s, '~')[3], chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||' ') AS amount_text
    FROM pieces
),
classified AS (
    SELECT *, account IN ('1', '2', '162', '4', '142', '62') AS listed,
           coalesce(regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS valid
    FROM tagged
),
stops AS (SELECT rid, min(idx) FILTER (WHERE listed AND NOT valid) AS stop_idx FROM classified GROUP BY rid),
totals AS (
    SELECT j.rid,
           coalesce(sum(CASE WHEN account = '1' THEN CAST(amount_text AS DOUBLE) END), 0.0) AS core_balance,
           coalesce(sum(CASE WHEN account = '2' THEN CAST(amount_text AS DOUBLE) END), 0.0) AS voice_and_sms_on_net
    FROM classified j JOIN stops s ON j.rid = s.rid
    WHERE j.listed AND j.valid AND (s.stop_idx IS NULL OR j.idx < s.stop_idx)
    GROUP BY j.rid
),
data_charges AS (
    SELECT r.a_subs, r.activity_type,
           coalesce(t.core_balance, 0.0) AS core_balance,
           CASE WHEN trim(r.begin_date, chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||' ') IS NULL OR length(trim(r.begin_date, chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||' ')) < 8 THEN '20170000'
                ELSE substr(trim(r.begin_date, chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||' '), 1, 8) END AS activity_date
    FROM (SELECT row_number() OVER () AS rid, * FROM raw_data_charges) r LEFT JOIN totals t ON r.rid = t.rid
),
voice AS (SELECT a_subs AS msisdn, substr(activity_date, 1, 6) AS month,
       sum(core) AS voice_core,
       sum(CASE WHEN activity_type = 'OutgoingCallAttempt' THEN core ELSE 0.0 END) AS call_core,
       sum(CASE WHEN activity_type = 'Cap3OriginatingSms' THEN core ELSE 0.0 END) AS sms_core,
       sum(CASE WHEN activity_type IS NOT NULL AND activity_type NOT IN ('OutgoingCallAttempt', 'Cap3OriginatingSms')
                THEN core ELSE 0.0 END) AS voice_other_core,
       sum(CASE WHEN activity_type = 'OutgoingCallAttempt' THEN promo ELSE 0.0 END) AS call_promo,
       sum(CASE WHEN activity_type = 'Cap3OriginatingSms' THEN promo ELSE 0.0 END) AS sms_promo
FROM (SELECT *, (CASE WHEN regexp_full_match(trim(core_balance, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(core_balance, ' ') AS DOUBLE) END) AS core, (CASE WHEN regexp_full_match(trim(voice_and_sms_on_net, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(voice_and_sms_on_net, ' ') AS DOUBLE) END) AS promo FROM voice_charges)
GROUP BY ALL),
data AS (SELECT a_subs AS msisdn, substr(activity_date, 1, 6) AS month, sum(core_balance) AS data_core,
       sum(CASE WHEN activity_type IS NOT NULL AND activity_type <> 'unitBasedCharge' THEN core_balance ELSE 0.0 END)
           AS data_other_core
FROM data_charges GROUP BY ALL),
combined AS (
    SELECT coalesce(v.msisdn, d.msisdn) AS msisdn, coalesce(v.month, d.month) AS month,
           v.voice_core, v.call_core, v.sms_core, v.voice_other_core, v.call_promo, v.sms_promo,
           d.data_core, d.data_other_core
    FROM voice v FULL OUTER JOIN data d ON v.msisdn = d.msisdn AND v.month = d.month
),
bands AS (
    SELECT *, coalesce(voice_core, 0) + coalesce(data_core, 0) AS core_total,
           coalesce(voice_other_core, 0) + coalesce(data_other_core, 0) AS other_total,
           CAST((SELECT count(*) FROM unnest([0, 5000, 10000, 20000, 30000, 40000, 50000, 60000, 70000, 80000, 90000,
                  100000, 200000, 300000, 400000, 500000, 600000, 700000, 800000, 900000, 1000000]) AS e(x)
                 WHERE x < coalesce(voice_core, 0) + coalesce(data_core, 0)) AS INTEGER) AS band
    FROM combined
),
reg AS (
    SELECT msisdn, max(substr(registdate, 7, 4)) AS reg_year FROM subscribers
    WHERE TRY_CAST(substr(registdate, 7, 4) AS INTEGER) BETWEEN 1971 AND 2017 GROUP BY msisdn
),
prov AS (
    SELECT so_tb AS msisdn, ma_tinh AS province FROM (
        SELECT so_tb, ma_tinh, row_number() OVER (
            PARTITION BY so_tb
            ORDER BY (CASE WHEN substr(last_updated_file, 13, 2) = '20' THEN substr(last_updated_file, 13, 4) || substr(last_updated_file, 11, 2) ELSE substr(last_updated_file, 9, 6) END) DESC NULLS LAST, last_updated_file DESC NULLS LAST, ma_tinh DESC NULLS LAST) AS rn
        FROM line_status)
    WHERE rn = 1
),
dim AS (SELECT p.msisdn, p.province, r.reg_year FROM prov p JOIN reg r ON p.msisdn = r.msisdn)
SELECT d.province, d.reg_year, b.month, b.band, count(*) AS subscribers, sum(core_total) AS core_total,
       sum(voice_core) AS voice_core, sum(call_core) AS call_core, sum(sms_core) AS sms_core,
       sum(voice_other_core) AS voice_other_core, sum(call_promo) AS call_promo, sum(sms_promo) AS sms_promo,
       sum(data_core) AS data_core, sum(data_other_core) AS data_other_core, sum(other_total) AS other_total
FROM bands b JOIN dim d ON b.msisdn = d.msisdn
GROUP BY ALL ORDER BY b.month NULLS FIRST, d.province NULLS FIRST, b.band NULLS FIRST, d.reg_year NULLS FIRST
