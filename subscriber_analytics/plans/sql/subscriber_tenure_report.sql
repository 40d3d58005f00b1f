WITH f AS (
    SELECT so_tb, ma_tinh, last_updated_file, (CASE WHEN substr(last_updated_file, 13, 2) = '20' THEN substr(last_updated_file, 13, 4) || substr(last_updated_file, 11, 2) ELSE substr(last_updated_file, 9, 6) END) AS month, CASE WHEN trang_thai = 'SP' THEN 1 ELSE 0 END AS cancelled
    FROM line_status),
v AS (SELECT * FROM f WHERE regexp_full_match(month, '[0-9]{6}')),
lines AS (
    SELECT so_tb, min(month) AS first_month, max(cancelled) AS cancelled,
           (SELECT ma_tinh FROM v v2 WHERE v2.so_tb = v.so_tb
            ORDER BY month DESC NULLS LAST, last_updated_file DESC NULLS LAST, ma_tinh DESC NULLS LAST LIMIT 1) AS province
    FROM v GROUP BY so_tb)
SELECT province,
       CAST(greatest(2017 * 12 + 12 - ((CAST(first_month AS INTEGER) // 100) * 12 + CAST(first_month AS INTEGER) % 100), 0)
            AS INTEGER) AS tenure_months,
       count(*) AS lines, sum(cancelled) AS cancelled, sum(cancelled) / count(*) AS cancelled_share
FROM lines GROUP BY ALL
