-- Quarterly arrivals per entry point with growth against the previous calendar
-- quarter and the same quarter a year earlier.
WITH dated AS (
  SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
  FROM arrivals WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND poe IS NOT NULL
),
g AS (
  SELECT poe, CAST(date_trunc('quarter', day) AS DATE) AS quarter, coalesce(sum(arrivals), 0) AS arrivals
  FROM dated WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT a.poe, a.quarter, CAST(a.arrivals AS BIGINT) AS arrivals,
       (a.arrivals / nullif(q.arrivals, 0) - 1) * 100 AS qoq_pct,
       (a.arrivals / nullif(y.arrivals, 0) - 1) * 100 AS yoy_pct
FROM g a
LEFT JOIN g q ON q.poe = a.poe AND q.quarter = CAST(a.quarter - INTERVAL 3 MONTH AS DATE)
LEFT JOIN g y ON y.poe = a.poe AND y.quarter = CAST(a.quarter - INTERVAL 12 MONTH AS DATE)
