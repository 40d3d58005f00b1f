SELECT (CASE WHEN a_subs IS NULL OR a_subs = '' THEN NULL WHEN starts_with(replace(a_subs, '+', ''), '0') THEN '84' || substr(replace(a_subs, '+', ''), 2) WHEN starts_with(replace(a_subs, '+', ''), '84') THEN replace(a_subs, '+', '') ELSE '84' || replace(a_subs, '+', '') END) AS number, count(*) AS rows, count(DISTINCT a_subs) AS spellings,
       regexp_full_match((CASE WHEN a_subs IS NULL OR a_subs = '' THEN NULL WHEN starts_with(replace(a_subs, '+', ''), '0') THEN '84' || substr(replace(a_subs, '+', ''), 2) WHEN starts_with(replace(a_subs, '+', ''), '84') THEN replace(a_subs, '+', '') ELSE '84' || replace(a_subs, '+', '') END), '[0-9]+') AS digits_only
FROM calls GROUP BY ALL
