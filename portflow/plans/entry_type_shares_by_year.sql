-- Each entry type's share of the year's arrivals, stacked Air, Land, Sea, others, null.
WITH dated AS (
  SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
  FROM arrivals WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
typed AS (
  SELECT poe, upper(substr(t, 1, 1)) || lower(substr(t, 2)) AS type
  FROM (SELECT poe, regexp_replace(type, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS t FROM poe)
),
g AS (
  SELECT year(d.day) AS year, t.type, coalesce(sum(d.arrivals), 0) AS arrivals
  FROM dated d LEFT JOIN typed t ON t.poe = d.poe
  WHERE d.day IS NOT NULL GROUP BY 1, 2
),
s AS (
  SELECT *, CAST(arrivals AS DOUBLE) / nullif(sum(arrivals) OVER (PARTITION BY year), 0) AS share,
         CASE WHEN type IS NULL THEN 4 WHEN type = 'Air' THEN 0 WHEN type = 'Land' THEN 1
              WHEN type = 'Sea' THEN 2 ELSE 3 END AS o
  FROM g
)
SELECT CAST(year AS INTEGER) AS year, type, CAST(arrivals AS BIGINT) AS arrivals, share,
       sum(share) OVER (PARTITION BY year ORDER BY o, type ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - share AS lower,
       sum(share) OVER (PARTITION BY year ORDER BY o, type ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upper
FROM s
