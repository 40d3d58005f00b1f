WITH loc AS (SELECT s.event_id, s.imsi, s.ts, s.message, s.tmsi, s.lac, s.cell, c.province, c.lat, c.lon
FROM signalling s LEFT JOIN cells c
  ON c.lac = CASE WHEN length(s.lac) >= 5 THEN s.lac ELSE lpad(s.lac, 5, '0') END
 AND c.cell = CASE WHEN length(s.cell) >= 5 THEN s.cell ELSE lpad(s.cell, 5, '0') END),
ev AS (SELECT DISTINCT ON (event_id) * FROM loc WHERE province IS NOT NULL),
pc AS (SELECT imsi, province, count(*) AS n FROM ev GROUP BY ALL),
ranked AS (SELECT imsi, province, n, sum(n) OVER (PARTITION BY imsi) AS events,
                  row_number() OVER (PARTITION BY imsi ORDER BY n DESC, province) AS rn FROM pc),
owner AS (SELECT imsi, msisdn FROM (
    SELECT imsi, msisdn, row_number() OVER (PARTITION BY imsi ORDER BY update_time DESC NULLS LAST, msisdn) AS rn
    FROM devices WHERE imsi IS NOT NULL) WHERE rn = 1)
SELECT r.imsi, o.msisdn, r.province AS home, r.events, r.n / r.events AS share
FROM ranked r LEFT JOIN owner o USING (imsi) WHERE r.rn = 1
