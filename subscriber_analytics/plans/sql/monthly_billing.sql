SELECT ma_tb AS msisdn, substr(last_updated_file, 3, 4) || substr(last_updated_file, 1, 2) AS month,
       sum((CASE WHEN regexp_full_match(trim(tien, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(tien, ' ') AS DOUBLE) END)) AS amount
FROM billing GROUP BY ALL
