WITH spelled AS (
  SELECT a_subs AS a, replace(a_subs, '+', '') AS sa, b_subs AS b, replace(b_subs, '+', '') AS sb
  FROM calls WHERE call_type IN ('MOC', 'SMO') AND a_subs <> '' AND b_subs <> ''
), contacts AS (
  SELECT DISTINCT
    CASE WHEN sa LIKE '0%' THEN '84' || substr(sa, 2) WHEN sa LIKE '84%' THEN sa ELSE '84' || sa END AS number,
    CASE WHEN sb LIKE '0%' THEN '84' || substr(sb, 2) WHEN sb LIKE '84%' THEN sb ELSE '84' || sb END AS contact
  FROM spelled
), others AS (
  SELECT *, count(*) OVER (PARTITION BY number) AS size FROM contacts WHERE number <> contact
), pairs AS (
  SELECT x.number, y.number AS match, count(*) AS shared, count(*) / (any_value(x.size) + any_value(y.size) - count(*)) AS similarity
  FROM others x JOIN others y ON x.contact = y.contact AND x.number <> y.number
  GROUP BY x.number, y.number HAVING count(*) >= 2
)
SELECT number, match, shared, similarity FROM pairs
QUALIFY row_number() OVER (PARTITION BY number ORDER BY similarity DESC, match) = 1
