WITH events AS (
    SELECT DISTINCT event_id, imsi, ts, CASE WHEN length(lac) >= 5 THEN lac ELSE lpad(lac, 5, '0') END AS lac5,
           CASE WHEN length(cell) >= 5 THEN cell ELSE lpad(cell, 5, '0') END AS cell5
    FROM signalling
),
placed AS (
    SELECT e.*, CASE WHEN c.lac IS NOT NULL THEN {'province': province, 'lat': lat, 'lon': lon} END AS place
    FROM events e LEFT JOIN cells c ON c.lac = lac5 AND c.cell = cell5
),
around AS (
    SELECT *, last_value(place IGNORE NULLS) OVER (PARTITION BY imsi ORDER BY ts, event_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
           first_value(place IGNORE NULLS) OVER (PARTITION BY imsi ORDER BY ts, event_id
                                                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after
    FROM placed
),
witnesses AS (
    SELECT lac5, cell5, before AS w, 1 AS event FROM around WHERE place IS NULL
    UNION ALL SELECT lac5, cell5, after, 0 FROM around WHERE place IS NULL
),
provinces AS (
    SELECT *, row_number() OVER (PARTITION BY lac5, cell5 ORDER BY seen DESC, province) AS rank
    FROM (SELECT lac5, cell5, w.province AS province, count(*) AS seen FROM witnesses WHERE w IS NOT NULL
          GROUP BY lac5, cell5, w.province)
)
SELECT lac5, cell5, events, n AS witnesses, province, lat, lon
FROM (SELECT lac5, cell5, CAST(sum(event) AS BIGINT) AS events, count(w.province) AS n, median(w.lat) AS lat, median(w.lon) AS lon
      FROM witnesses GROUP BY ALL)
LEFT JOIN (SELECT * FROM provinces WHERE rank = 1) USING (lac5, cell5)
