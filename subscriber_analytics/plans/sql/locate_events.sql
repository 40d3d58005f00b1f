SELECT s.event_id, s.imsi, s.ts, s.message, s.tmsi, s.lac, s.cell, c.province, c.lat, c.lon
FROM signalling s LEFT JOIN cells c
  ON c.lac = CASE WHEN length(s.lac) >= 5 THEN s.lac ELSE lpad(s.lac, 5, '0') END
 AND c.cell = CASE WHEN length(s.cell) >= 5 THEN s.cell ELSE lpad(s.cell, 5, '0') END
