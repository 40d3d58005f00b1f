WITH cohorts AS (
    SELECT msisdn,
           max(CASE WHEN regexp_full_match(substr(registdate, 7, 4) || substr(registdate, 4, 2), '[+-]?[0-9]+')
                    THEN CAST(substr(registdate, 7, 4) || substr(registdate, 4, 2) AS INTEGER) END) AS cohort
    FROM subscribers WHERE substr(registdate, 7, 4) = '2017' GROUP BY msisdn
),
billed AS (SELECT ma_tb AS msisdn, substr(last_updated_file, 3, 4) || substr(last_updated_file, 1, 2) AS month,
                  sum((CASE WHEN regexp_full_match(trim(tien, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(tien, ' ') AS DOUBLE) END)) AS amount FROM billing GROUP BY ALL)
SELECT month, cohort, sum(amount) AS revenue, count(*) FILTER (WHERE amount > 0) AS payers,
       count(*) FILTER (WHERE amount > 0 AND amount <= 50000) AS payers_to_50k,
       count(*) FILTER (WHERE amount > 50000 AND amount <= 100000) AS payers_50k_100k,
       count(*) FILTER (WHERE amount > 100000 AND amount <= 200000) AS payers_100k_200k,
       count(*) FILTER (WHERE amount > 200000 AND amount <= 500000) AS payers_200k_500k,
       count(*) FILTER (WHERE amount > 500000) AS payers_over_500k
FROM billed JOIN cohorts USING (msisdn) GROUP BY ALL ORDER BY cohort NULLS FIRST, month NULLS FIRST
