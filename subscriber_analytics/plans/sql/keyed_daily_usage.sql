WITH t AS (
    SELECT a_subs AS msisdn, activity_date AS day, sum((CASE WHEN regexp_full_match(trim(downlink, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(downlink, ' ') AS DOUBLE) END)) AS downlink, sum((CASE WHEN regexp_full_match(trim(uplink, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(uplink, ' ') AS DOUBLE) END)) AS uplink
    FROM data_sessions GROUP BY ALL),
h AS (
    SELECT *, list_reduce(
               list_transform(string_split('msisdn:' || coalesce(msisdn, 'null') || ',date:' || coalesce(day, 'null'), ''),
                              lambda x: unicode(x)::BIGINT),
               lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT) AS folded
    FROM t)
SELECT msisdn, day, downlink, uplink,
       CAST(CASE WHEN folded >= 2147483648 THEN folded - 4294967296 ELSE folded END AS INTEGER) AS code
FROM h
