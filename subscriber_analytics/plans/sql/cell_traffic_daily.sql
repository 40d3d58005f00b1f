WITH ev AS (
    SELECT DISTINCT ON (event_id) CAST(ts AS DATE) AS day,
           CASE WHEN length(lac) >= 5 THEN lac ELSE lpad(lac, 5, '0') END AS lac5,
           CASE WHEN length(cell) >= 5 THEN cell ELSE lpad(cell, 5, '0') END AS cell5, imsi
    FROM signalling
)
SELECT e.day, e.lac5, e.cell5, c.province, count(*) AS events, count(DISTINCT e.imsi) AS subscribers
FROM ev e LEFT JOIN cells c ON c.lac = e.lac5 AND c.cell = e.cell5 GROUP BY ALL
