SELECT CASE WHEN length(msisdn) > 255 THEN substr(msisdn, 1, 254) ELSE coalesce(msisdn, '') END AS msisdn, CASE WHEN length(update_time) > 255 THEN substr(update_time, 1, 254) ELSE coalesce(update_time, '') END AS update_time, CASE WHEN length(address) > 255 THEN substr(address, 1, 254) ELSE coalesce(address, '') END AS address, CASE WHEN length(birthday) > 255 THEN substr(birthday, 1, 254) ELSE coalesce(birthday, '') END AS birthday, CASE WHEN length(idnumber) > 255 THEN substr(idnumber, 1, 254) ELSE coalesce(idnumber, '') END AS idnumber, CASE WHEN length(msisdn_type) > 255 THEN substr(msisdn_type, 1, 254) ELSE coalesce(msisdn_type, '') END AS msisdn_type, CASE WHEN length(name) > 255 THEN substr(name, 1, 254) ELSE coalesce(name, '') END AS name, CASE WHEN length(placeofissue) > 255 THEN substr(placeofissue, 1, 254) ELSE coalesce(placeofissue, '') END AS placeofissue, CASE WHEN length(registdate) > 255 THEN substr(registdate, 1, 254) ELSE coalesce(registdate, '') END AS registdate, CASE WHEN length(sex) > 255 THEN substr(sex, 1, 254) ELSE coalesce(sex, '') END AS sex, CASE WHEN length(status) > 255 THEN substr(status, 1, 254) ELSE coalesce(status, '') END AS status, CASE WHEN length(type) > 255 THEN substr(type, 1, 254) ELSE coalesce(type, '') END AS type FROM subscribers
