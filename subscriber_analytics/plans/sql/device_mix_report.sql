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
dim AS (SELECT p.msisdn, p.province, r.reg_year FROM prov p JOIN reg r ON p.msisdn = r.msisdn),
v AS (
    SELECT *, TRY_STRPTIME(substr(trim(update_time, chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||' '), 1, 19), '%Y-%m-%d %H:%M:%S') AS vt
    FROM devices),
latest AS (SELECT DISTINCT ON (msisdn) msisdn, update_time, brand, model_device, device_category, os_name, os_version, imei, imsi,
       support_3g
FROM v ORDER BY msisdn, vt DESC NULLS LAST, last_detection DESC NULLS LAST, imei DESC NULLS LAST,
       msisdn DESC NULLS LAST, update_time DESC NULLS LAST, support_2g DESC NULLS LAST, support_3g DESC NULLS LAST,
       brand DESC NULLS LAST, cam_resolution DESC NULLS LAST, data_support DESC NULLS LAST,
       device_category DESC NULLS LAST, display_resolution DESC NULLS LAST, imei DESC NULLS LAST, imsi DESC NULLS LAST,
       last_configuration DESC NULLS LAST, last_detection DESC NULLS LAST, model_device DESC NULLS LAST,
       msisdn_type DESC NULLS LAST, os_brand DESC NULLS LAST, os_name DESC NULLS LAST, os_version DESC NULLS LAST,
       ota_support DESC NULLS LAST, weight DESC NULLS LAST
),
b AS (SELECT d.province, CASE WHEN upper(trim(l.brand, ' ')) IS NULL OR upper(trim(l.brand, ' ')) = '' THEN 'UNKNOWN'
                            ELSE upper(trim(l.brand, ' ')) END AS brand
      FROM dim d JOIN latest l USING (msisdn)),
c AS (SELECT province, brand, count(*) AS subscribers FROM b GROUP BY ALL)
SELECT province, brand, subscribers, subscribers / sum(subscribers) OVER (PARTITION BY province) AS share FROM c
