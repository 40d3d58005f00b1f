WITH ev AS (
    SELECT DISTINCT ON (event_id) CAST(ts AS DATE) AS day, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start,
           CASE WHEN length(lac) >= 5 THEN lac ELSE lpad(lac, 5, '0') END AS lac5,
           CASE WHEN length(cell) >= 5 THEN cell ELSE lpad(cell, 5, '0') END AS cell5
    FROM signalling),
counts AS (SELECT day, lac5, cell5, window_start, count(*) AS events FROM ev GROUP BY ALL),
ranked AS (
    SELECT *, sum(events) OVER (PARTITION BY day, lac5, cell5) AS day_events,
           row_number() OVER (PARTITION BY day, lac5, cell5 ORDER BY events DESC, window_start) AS r
    FROM counts)
SELECT r.day, r.lac5, r.cell5, c.province, r.window_start AS busiest_window_start, r.events AS busiest_events,
       r.day_events
FROM ranked r LEFT JOIN cells c ON c.lac = r.lac5 AND c.cell = r.cell5 WHERE r.r = 1
