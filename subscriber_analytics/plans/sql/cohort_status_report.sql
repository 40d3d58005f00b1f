WITH cohorts AS (
    SELECT msisdn,
           max(CASE WHEN regexp_full_match(substr(registdate, 7, 4) || substr(registdate, 4, 2), '[+-]?[0-9]+')
                    THEN CAST(substr(registdate, 7, 4) || substr(registdate, 4, 2) AS INTEGER) END) AS cohort
    FROM subscribers WHERE substr(registdate, 7, 4) = '2017' GROUP BY msisdn
)
SELECT (CASE WHEN substr(last_updated_file, 13, 2) = '20' THEN substr(last_updated_file, 13, 4) || substr(last_updated_file, 11, 2) ELSE substr(last_updated_file, 9, 6) END) AS month, c.cohort,
       sum(CASE WHEN trang_thai = 'SP' THEN 1 ELSE 0 END) AS cancelled,
       sum(CASE WHEN goi_di = 'D' AND goi_den = 'D' THEN 1 ELSE 0 END) AS barred_both,
       sum(CASE WHEN goi_di = 'D' OR goi_den = 'D' THEN 1 ELSE 0 END) AS barred_any
FROM line_status l JOIN cohorts c ON l.so_tb = c.msisdn GROUP BY ALL ORDER BY c.cohort NULLS FIRST, month NULLS FIRST
