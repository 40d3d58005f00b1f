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
s AS (
    SELECT (CASE WHEN ma_tb IS NULL OR ma_tb = '' THEN NULL WHEN starts_with(replace(ma_tb, '+', ''), '0') THEN '84' || substr(replace(ma_tb, '+', ''), 2) WHEN starts_with(replace(ma_tb, '+', ''), '84') THEN replace(ma_tb, '+', '') ELSE '84' || replace(ma_tb, '+', '') END) AS number, substr(last_updated_file, 3, 4) || substr(last_updated_file, 1, 2) AS month,
           (CASE WHEN regexp_full_match(trim(tien, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(tien, ' ') AS DOUBLE) END) AS billed, NULL::DOUBLE AS charged FROM billing
    UNION ALL
    SELECT (CASE WHEN a_subs IS NULL OR a_subs = '' THEN NULL WHEN starts_with(replace(a_subs, '+', ''), '0') THEN '84' || substr(replace(a_subs, '+', ''), 2) WHEN starts_with(replace(a_subs, '+', ''), '84') THEN replace(a_subs, '+', '') ELSE '84' || replace(a_subs, '+', '') END), substr(activity_date, 1, 6), NULL, (CASE WHEN regexp_full_match(trim(core_balance, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(core_balance, ' ') AS DOUBLE) END) FROM voice_charges
    UNION ALL
    SELECT (CASE WHEN a_subs IS NULL OR a_subs = '' THEN NULL WHEN starts_with(replace(a_subs, '+', ''), '0') THEN '84' || substr(replace(a_subs, '+', ''), 2) WHEN starts_with(replace(a_subs, '+', ''), '84') THEN replace(a_subs, '+', '') ELSE '84' || replace(a_subs, '+', '') END), substr(activity_date, 1, 6), NULL, core_balance FROM data_charges)
SELECT number, month, sum(billed) AS billed, sum(charged) AS charged,
       coalesce(sum(billed), 0) - coalesce(sum(charged), 0) AS difference
FROM s WHERE number IS NOT NULL GROUP BY ALL
