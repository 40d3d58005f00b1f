WITH cohorts AS (
    SELECT msisdn,
           max(CASE WHEN regexp_full_match(substr(registdate, 7, 4) || substr(registdate, 4, 2), '[+-]?[0-9]+')
                    THEN CAST(substr(registdate, 7, 4) || substr(registdate, 4, 2) AS INTEGER) END) AS cohort
    FROM subscribers WHERE substr(registdate, 7, 4) = '2017' GROUP BY msisdn
),
members AS (SELECT * FROM cohorts WHERE cohort IS NOT NULL),
cancel AS (SELECT so_tb AS msisdn, min((CASE WHEN substr(last_updated_file, 13, 2) = '20' THEN substr(last_updated_file, 13, 4) || substr(last_updated_file, 11, 2) ELSE substr(last_updated_file, 9, 6) END)) AS cm FROM line_status WHERE trang_thai = 'SP' GROUP BY so_tb),
pm AS (
    SELECT m.cohort,
           CASE WHEN regexp_full_match(c.cm, '[+-]?[0-9]+') THEN
                greatest((CAST(c.cm AS INTEGER) // 100) * 12 + CAST(c.cm AS INTEGER) % 100
                         - ((m.cohort // 100) * 12 + m.cohort % 100), 0) END AS k
    FROM members m LEFT JOIN cancel c USING (msisdn)),
grid AS (
    SELECT cohort, count(*) AS cohort_size,
           unnest(range(0, greatest(2017 * 12 + 12 - ((cohort // 100) * 12 + cohort % 100), 0) + 1)) AS months_since
    FROM pm GROUP BY cohort)
SELECT g.cohort, CAST(g.months_since AS INTEGER) AS months_since,
       (SELECT count(*) FROM pm WHERE pm.cohort = g.cohort AND pm.k <= g.months_since) AS cancelled, g.cohort_size
FROM grid g
