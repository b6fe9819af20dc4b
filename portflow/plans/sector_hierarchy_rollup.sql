-- Every sector's level rebuilt from the lowest codes with data, to any depth.
WITH RECURSIVE typed AS (
  SELECT series, method, regexp_replace(sector, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS sector, CAST(date_trunc('quarter', CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS DATE) AS quarter,
         CASE WHEN regexp_full_match(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DECIMAL(38,6)) END AS amount
  FROM (SELECT DISTINCT * FROM gdp) WHERE regexp_full_match(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') AND (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NOT NULL
),
own AS (
  SELECT sector, quarter, sum(amount) AS own FROM typed
  WHERE series = 'abs' AND method = 'production' GROUP BY 1, 2
),
anc(sector, quarter, own, a) AS (
  SELECT sector, quarter, own, sector FROM own
  UNION ALL
  SELECT sector, quarter, own, CASE WHEN regexp_full_match(a, 'p[0-9]+') AND a <> 'p0' THEN 'p0' WHEN regexp_full_match(a, '.+\.[0-9]+') THEN regexp_extract(a, '^(.+)\.[0-9]+$', 1) END
  FROM anc WHERE CASE WHEN regexp_full_match(a, 'p[0-9]+') AND a <> 'p0' THEN 'p0' WHEN regexp_full_match(a, '.+\.[0-9]+') THEN regexp_extract(a, '^(.+)\.[0-9]+$', 1) END IS NOT NULL
),
below AS (SELECT DISTINCT a AS sector, quarter FROM anc WHERE a <> sector),
lowest AS (
  SELECT o.* FROM own o WHERE NOT EXISTS (SELECT 1 FROM below b WHERE b.sector = o.sector AND b.quarter = o.quarter)
),
rolled AS (
  SELECT x.a AS sector, x.quarter, sum(x.own) AS rolled
  FROM anc x JOIN lowest l ON l.sector = x.sector AND l.quarter = x.quarter GROUP BY 1, 2
)
SELECT r.sector, r.quarter, CAST(o.own AS DOUBLE) AS own_value, CAST(r.rolled AS DOUBLE) AS rolled_value
FROM rolled r LEFT JOIN own o ON o.sector = r.sector AND o.quarter = r.quarter
