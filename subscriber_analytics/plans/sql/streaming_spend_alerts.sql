WITH r AS (
    SELECT a_subs AS msisdn, activity_date AS day, row_number() OVER () AS rn, (CASE WHEN regexp_full_match(trim(core_balance, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(core_balance, ' ') AS DOUBLE) END) AS amount
    FROM voice_charges),
run AS (
    SELECT msisdn, day, rn,
           count(*) OVER (PARTITION BY msisdn, day ORDER BY rn ROWS UNBOUNDED PRECEDING) AS rows_seen,
           coalesce(sum(amount) OVER (PARTITION BY msisdn, day ORDER BY rn ROWS UNBOUNDED PRECEDING), 0) AS total
    FROM r)
SELECT DISTINCT ON (msisdn, day) msisdn, day, rows_seen, total AS spend_at_alert
FROM run WHERE total > 100000 ORDER BY msisdn, day, rn
