-- Percentage points that each sector added to the year-on-year growth of total output.
WITH v AS (
  SELECT regexp_replace(sector, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS sector, date_trunc('quarter', CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS q, CAST(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) AS x
  FROM gdp WHERE series = 'abs' AND method = 'production' AND (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NOT NULL AND regexp_full_match(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
),
l AS (SELECT sector, q, min(x) AS x FROM v GROUP BY sector, q HAVING count(DISTINCT x) = 1),
y AS (SELECT a.sector, a.q, a.x, b.x AS x0 FROM l a JOIN l b ON b.sector = a.sector AND b.q = a.q - INTERVAL 1 YEAR)
SELECT y.sector, CAST(y.q AS DATE) AS quarter, (y.x - y.x0) / nullif(t.x0, 0) * 100 AS contribution_pp, (t.x - t.x0) / nullif(t.x0, 0) * 100 AS total_growth_pct
FROM y JOIN y t ON t.q = y.q AND t.sector = 'p0'
