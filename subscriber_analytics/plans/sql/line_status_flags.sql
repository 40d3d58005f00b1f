SELECT so_tb, ma_tinh, last_updated_file, (CASE WHEN substr(last_updated_file, 13, 2) = '20' THEN substr(last_updated_file, 13, 4) || substr(last_updated_file, 11, 2) ELSE substr(last_updated_file, 9, 6) END) AS month,
       CASE WHEN trang_thai = 'SP' THEN 1 ELSE 0 END AS cancelled,
       CASE WHEN goi_di = 'D' AND goi_den = 'D' THEN 1 ELSE 0 END AS barred_both,
       CASE WHEN goi_di = 'D' OR goi_den = 'D' THEN 1 ELSE 0 END AS barred_any
FROM line_status
