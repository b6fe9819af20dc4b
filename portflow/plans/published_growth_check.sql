-- Published growth rows against growth recomputed from published levels.
WITH typed AS (
  SELECT series, method, regexp_replace(sector, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS sector, CAST(date_trunc('quarter', CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS DATE) AS quarter,
         CASE WHEN regexp_full_match(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DECIMAL(38,6)) END AS amount
  FROM (SELECT DISTINCT * FROM gdp) WHERE regexp_full_match(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') AND (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NOT NULL
),
cells AS (
  SELECT method, sector, quarter, series, min(amount) AS amount FROM typed
  GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT amount) = 1
),
lv AS (SELECT method, sector, quarter, amount AS level FROM cells WHERE series = 'abs'),
g AS (
  SELECT *, CAST(quarter - CASE WHEN series = 'growth_qoq' THEN INTERVAL 3 MONTH ELSE INTERVAL 12 MONTH END AS DATE) AS cq
  FROM cells WHERE series IN ('growth_qoq', 'growth_yoy')
)
SELECT g.method, g.sector, g.quarter, g.series, CAST(g.amount AS DOUBLE) AS published,
       (CAST(a.level AS DOUBLE) / nullif(CAST(b.level AS DOUBLE), 0) - 1) * 100 AS recomputed,
       CAST(g.amount AS DOUBLE) - (CAST(a.level AS DOUBLE) / nullif(CAST(b.level AS DOUBLE), 0) - 1) * 100 AS gap
FROM g
JOIN lv a ON a.method = g.method AND a.sector = g.sector AND a.quarter = g.quarter
JOIN lv b ON b.method = g.method AND b.sector = g.sector AND b.quarter = g.cq
