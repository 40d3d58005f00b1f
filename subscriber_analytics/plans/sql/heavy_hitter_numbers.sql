WITH counts AS (SELECT (CASE WHEN a_subs IS NULL OR a_subs = '' THEN NULL WHEN starts_with(replace(a_subs, '+', ''), '0') THEN '84' || substr(replace(a_subs, '+', ''), 2) WHEN starts_with(replace(a_subs, '+', ''), '84') THEN replace(a_subs, '+', '') ELSE '84' || replace(a_subs, '+', '') END) AS number, count(*) AS rows FROM calls GROUP BY ALL),
known AS (SELECT * FROM counts WHERE number IS NOT NULL)
SELECT number, rows / (SELECT sum(rows) FROM known) AS share_estimate FROM known
WHERE rows / (SELECT sum(rows) FROM known) >= 0.01
