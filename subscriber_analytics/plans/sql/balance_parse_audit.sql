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
lost AS (
    SELECT j.rid, count(*) FILTER (WHERE j.idx > s.stop_idx AND length(j.s) > 0) AS lost
    FROM classified j JOIN stops s USING (rid) GROUP BY j.rid),
r AS (
    SELECT row_number() OVER () AS rid, balances_info,
           CASE WHEN trim(begin_date, chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||' ') IS NULL OR length(trim(begin_date, chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||' ')) < 8 THEN '20170000'
                ELSE substr(trim(begin_date, chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||' '), 1, 8) END AS day
    FROM raw_data_charges)
SELECT substr(r.day, 1, 6) AS month, count(*) AS records,
       count(*) FILTER (WHERE r.balances_info IS NULL OR r.balances_info = '') AS empty_balances,
       count(*) FILTER (WHERE s.stop_idx IS NOT NULL) AS stopped,
       coalesce(sum(l.lost) FILTER (WHERE s.stop_idx IS NOT NULL), 0) AS lost_entries
FROM r JOIN stops s USING (rid) JOIN lost l USING (rid) GROUP BY ALL
