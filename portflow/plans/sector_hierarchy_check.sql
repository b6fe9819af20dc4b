-- Each parent sector's level against the sum of its direct children per quarter.
WITH typed AS (
  SELECT series, method, regexp_replace(sector, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS sector, CAST(date_trunc('quarter', CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS DATE) AS quarter,
         CASE WHEN regexp_full_match(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DECIMAL(38,6)) END AS amount
  FROM (SELECT DISTINCT * FROM gdp) WHERE regexp_full_match(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') AND (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NOT NULL
),
own AS (
  SELECT sector, quarter, sum(amount) AS own FROM typed
  WHERE series = 'abs' AND method = 'production' GROUP BY 1, 2
),
ch AS (
  SELECT CASE WHEN regexp_full_match(sector, 'p[0-9]+') AND sector <> 'p0' THEN 'p0' WHEN regexp_full_match(sector, '.+\.[0-9]+') THEN regexp_extract(sector, '^(.+)\.[0-9]+$', 1) END AS parent, quarter, sum(own) AS children_sum, count(DISTINCT sector) AS n
  FROM own GROUP BY 1, 2
)
SELECT o.sector, o.quarter, CAST(o.own AS DOUBLE) AS parent_value, CAST(c.children_sum AS DOUBLE) AS children_sum,
       CAST(c.n AS INTEGER) AS n_children, CAST(o.own - c.children_sum AS DOUBLE) AS diff
FROM own o JOIN ch c ON c.parent = o.sector AND c.quarter = o.quarter
