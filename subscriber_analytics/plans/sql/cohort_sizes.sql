WITH cohorts AS (
    SELECT msisdn,
           max(CASE WHEN regexp_full_match(substr(registdate, 7, 4) || substr(registdate, 4, 2), '[+-]?[0-9]+')
                    THEN CAST(substr(registdate, 7, 4) || substr(registdate, 4, 2) AS INTEGER) END) AS cohort
    FROM subscribers WHERE substr(registdate, 7, 4) = '2017' GROUP BY msisdn
)
SELECT cohort, count(msisdn) AS cohort_size FROM cohorts GROUP BY cohort
