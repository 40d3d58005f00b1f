WITH reg AS (
    SELECT msisdn, max(substr(registdate, 7, 4)) AS reg_year FROM subscribers
    WHERE TRY_CAST(substr(registdate, 7, 4) AS INTEGER) BETWEEN 1971 AND 2017 GROUP BY msisdn
),
prov AS (
    SELECT so_tb AS msisdn, ma_tinh AS province FROM (
        SELECT so_tb, ma_tinh, row_number() OVER (
            PARTITION BY so_tb
            ORDER BY (CASE WHEN substr(last_updated_file, 13, 2) = '20' THEN substr(last_updated_file, 13, 4) || substr(last_updated_file, 11, 2) ELSE substr(last_updated_file, 9, 6) END) DESC NULLS LAST, last_updated_file DESC NULLS LAST, ma_tinh DESC NULLS LAST) AS rn
        FROM line_status)
    WHERE rn = 1
),
dim AS (SELECT p.msisdn, p.province, r.reg_year FROM prov p JOIN reg r ON p.msisdn = r.msisdn)
SELECT * FROM dim
