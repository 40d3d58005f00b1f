WITH ev AS (
    SELECT DISTINCT ON (event_id) time_bucket(INTERVAL 15 MINUTE, ts) AS window_start,
           CASE WHEN length(lac) >= 5 THEN lac ELSE lpad(lac, 5, '0') END AS lac5,
           CASE WHEN length(cell) >= 5 THEN cell ELSE lpad(cell, 5, '0') END AS cell5
    FROM signalling)
SELECT e.window_start, e.lac5, e.cell5, c.province, count(*) AS events
FROM ev e LEFT JOIN cells c ON c.lac = e.lac5 AND c.cell = e.cell5 GROUP BY ALL
