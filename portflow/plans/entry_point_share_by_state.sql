-- Each known entry point's share of its state's yearly arrivals.
WITH d AS (
  SELECT poe, arrivals, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
  FROM arrivals WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND poe IS NOT NULL
),
g AS (
  SELECT p.state, CAST(year(d.day) AS INTEGER) AS year, d.poe, coalesce(sum(d.arrivals), 0) AS arrivals
  FROM d JOIN poe p ON p.poe = d.poe
  WHERE d.day IS NOT NULL AND p.state IS NOT NULL GROUP BY 1, 2, 3
)
SELECT state, year, poe, CAST(arrivals AS BIGINT) AS arrivals,
       arrivals / nullif(sum(arrivals) OVER (PARTITION BY state, year), 0) AS share
FROM g
