SELECT l.so_tb AS msisdn, l.ma_tinh AS province, substr(s.registdate, 7, 4) AS reg_year
FROM line_status l JOIN subscribers s ON l.so_tb = s.msisdn
WHERE TRY_CAST(substr(s.registdate, 7, 4) AS INTEGER) BETWEEN 1971 AND 2017
