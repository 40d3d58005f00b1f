WITH counts AS (SELECT (CASE WHEN a_subs IS NULL OR a_subs = '' THEN NULL WHEN starts_with(replace(a_subs, '+', ''), '0') THEN '84' || substr(replace(a_subs, '+', ''), 2) WHEN starts_with(replace(a_subs, '+', ''), '84') THEN replace(a_subs, '+', '') ELSE '84' || replace(a_subs, '+', '') END) AS number, count(*) AS rows FROM calls GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, number) AS INTEGER) AS rank, number, rows,
       rows / (SELECT sum(rows) FROM counts) AS share
FROM counts WHERE number IS NOT NULL ORDER BY rows DESC, number LIMIT 20
