SELECT 'subscribers' AS table_name, CASE WHEN length(msisdn) > 255 THEN substr(msisdn, 1, 254) ELSE coalesce(msisdn, '') END AS msisdn, CASE WHEN length(address) > 255 THEN substr(address, 1, 254) ELSE coalesce(address, '') END AS address,
       CASE WHEN length(name) > 255 THEN substr(name, 1, 254) ELSE coalesce(name, '') END AS name, CASE WHEN length(registdate) > 255 THEN substr(registdate, 1, 254) ELSE coalesce(registdate, '') END AS registdate, NULL::VARCHAR AS lac, NULL::VARCHAR AS cell,
       NULL::DOUBLE AS lat, NULL::DOUBLE AS lon
FROM subscribers
UNION ALL
SELECT 'cells', NULL, NULL, NULL, NULL, CASE WHEN length(lac) > 255 THEN substr(lac, 1, 254) ELSE coalesce(lac, '') END, CASE WHEN length(cell) > 255 THEN substr(cell, 1, 254) ELSE coalesce(cell, '') END, coalesce(lat, 0.0), coalesce(lon, 0.0) FROM cells
