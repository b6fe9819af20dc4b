-- Tourism-related sectors' share of total output per quarter (levels only).
WITH typed AS (
  SELECT series, method, regexp_replace(sector, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS sector, CAST(date_trunc('quarter', CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS DATE) AS quarter,
         CASE WHEN regexp_full_match(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DECIMAL(38,6)) END AS amount
  FROM (SELECT DISTINCT * FROM gdp) WHERE regexp_full_match(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') AND (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NOT NULL
),
pairs AS (SELECT DISTINCT method, regexp_replace(sector, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS sector FROM sectors),
fl AS (
  SELECT t.*, EXISTS (SELECT 1 FROM pairs p WHERE p.method = t.method AND p.sector = t.sector) AS listed
  FROM typed t WHERE series = 'abs'
),
g AS (
  SELECT quarter, sum(amount) FILTER (WHERE listed) AS t,
         sum(amount) FILTER (WHERE sector = 'p0' AND method = 'production') AS p
  FROM fl GROUP BY quarter
)
SELECT quarter, CAST(t AS DOUBLE) AS tourism, CAST(p AS DOUBLE) AS total,
       CAST(t AS DOUBLE) / nullif(CAST(p AS DOUBLE), 0) * 100 AS share_pct
FROM g WHERE t IS NOT NULL OR p IS NOT NULL
