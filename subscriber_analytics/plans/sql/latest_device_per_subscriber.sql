WITH v AS (
    SELECT *, TRY_STRPTIME(substr(trim(update_time, chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||' '), 1, 19), '%Y-%m-%d %H:%M:%S') AS vt
    FROM devices)
SELECT DISTINCT ON (msisdn) msisdn, update_time, brand, model_device, device_category, os_name, os_version, imei, imsi,
       support_3g
FROM v ORDER BY msisdn, vt DESC NULLS LAST, last_detection DESC NULLS LAST, imei DESC NULLS LAST,
       msisdn DESC NULLS LAST, update_time DESC NULLS LAST, support_2g DESC NULLS LAST, support_3g DESC NULLS LAST,
       brand DESC NULLS LAST, cam_resolution DESC NULLS LAST, data_support DESC NULLS LAST,
       device_category DESC NULLS LAST, display_resolution DESC NULLS LAST, imei DESC NULLS LAST, imsi DESC NULLS LAST,
       last_configuration DESC NULLS LAST, last_detection DESC NULLS LAST, model_device DESC NULLS LAST,
       msisdn_type DESC NULLS LAST, os_brand DESC NULLS LAST, os_name DESC NULLS LAST, os_version DESC NULLS LAST,
       ota_support DESC NULLS LAST, weight DESC NULLS LAST
