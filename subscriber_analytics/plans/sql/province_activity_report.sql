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
dim AS (SELECT p.msisdn, p.province, r.reg_year FROM prov p JOIN reg r ON p.msisdn = r.msisdn),
active AS (
    SELECT DISTINCT msisdn, month FROM (
        SELECT a_subs AS msisdn, substr(activity_date, 1, 6) AS month FROM calls
        UNION ALL SELECT a_subs, substr(activity_date, 1, 6) FROM data_sessions
        UNION ALL SELECT a_subs, substr(activity_date, 1, 6) FROM voice_charges
        UNION ALL SELECT a_subs, substr(activity_date, 1, 6) FROM data_charges)
),
base AS (SELECT province, count(*) AS base FROM dim GROUP BY province)
SELECT d.province, a.month, count(*) AS active, base.base, count(*) / base.base AS active_share
FROM active a JOIN dim d USING (msisdn) JOIN base ON d.province IS NOT DISTINCT FROM base.province
GROUP BY d.province, a.month, base.base
