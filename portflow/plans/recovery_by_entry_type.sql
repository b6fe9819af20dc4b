-- Quarterly arrivals by entry type as a percentage of the same quarter of 2019.
WITH dated AS (
  SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
  FROM arrivals WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
typed AS (
  SELECT poe, upper(substr(t, 1, 1)) || lower(substr(t, 2)) AS type
  FROM (SELECT poe, regexp_replace(type, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS t FROM poe)
),
g AS (
  SELECT t.type, CAST(date_trunc('quarter', d.day) AS DATE) AS quarter, coalesce(sum(d.arrivals), 0) AS arrivals
  FROM dated d LEFT JOIN typed t ON t.poe = d.poe
  WHERE d.day IS NOT NULL GROUP BY 1, 2
)
SELECT a.type, a.quarter, CAST(a.arrivals AS BIGINT) AS arrivals, CAST(b.arrivals AS BIGINT) AS base_2019,
       a.arrivals * 100.0 / nullif(b.arrivals, 0) AS recovery_pct
FROM g a LEFT JOIN g b
  ON b.type IS NOT DISTINCT FROM a.type AND year(b.quarter) = 2019 AND quarter(b.quarter) = quarter(a.quarter)
