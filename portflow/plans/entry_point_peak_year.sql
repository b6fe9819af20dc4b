-- Busiest year of each entry point (earliest on ties) and its total.
WITH dated AS (
  SELECT poe, arrivals, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
  FROM arrivals WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND poe IS NOT NULL
),
g AS (
  SELECT poe, year(day) AS year, coalesce(sum(arrivals), 0) AS total
  FROM dated WHERE day IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY poe ORDER BY total DESC, year) AS rn,
             count(*) OVER (PARTITION BY poe) AS n FROM g)
SELECT poe, CAST(year AS INTEGER) AS peak_year, CAST(total AS BIGINT) AS peak_total,
       CAST(n AS INTEGER) AS years_active
FROM r WHERE rn = 1
