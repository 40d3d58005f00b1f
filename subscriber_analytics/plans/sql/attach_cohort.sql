WITH cohorts AS (
    SELECT msisdn,
           max(CASE WHEN regexp_full_match(substr(registdate, 7, 4) || substr(registdate, 4, 2), '[+-]?[0-9]+')
                    THEN CAST(substr(registdate, 7, 4) || substr(registdate, 4, 2) AS INTEGER) END) AS cohort
    FROM subscribers WHERE substr(registdate, 7, 4) = '2017' GROUP BY msisdn
),
billed AS (SELECT ma_tb AS msisdn, substr(last_updated_file, 3, 4) || substr(last_updated_file, 1, 2) AS month,
                  sum((CASE WHEN regexp_full_match(trim(tien, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(tien, ' ') AS DOUBLE) END)) AS amount FROM billing GROUP BY ALL)
SELECT b.msisdn, b.month, b.amount, c.cohort FROM billed b JOIN cohorts c ON b.msisdn = c.msisdn
