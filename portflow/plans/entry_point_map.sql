-- Located entry points with 2023 arrivals, Mercator coordinates and symbol size.
WITH dated AS (
  SELECT poe, arrivals, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
  FROM arrivals WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
totals AS (
  SELECT poe, coalesce(sum(arrivals), 0) AS arrivals_total FROM dated WHERE year(day) = 2023 GROUP BY poe
),
located AS (
  SELECT t.poe, t.arrivals_total, p.lat, p.long, p.type, p.state
  FROM totals t JOIN poe p ON p.poe = t.poe
  WHERE p.lat IS NOT NULL AND p.long IS NOT NULL
),
m AS (SELECT max(arrivals_total) AS mx FROM located)
SELECT poe, CAST(arrivals_total AS BIGINT) AS arrivals_total, lat, long, type, state,
       radians(long) AS x, ln(tan(pi() / 4 + radians(lat) / 2)) AS y,
       CASE WHEN arrivals_total < 0 THEN NULL
            WHEN m.mx = 0 THEN 30.0
            ELSE 30.0 + 1170.0 * sqrt(arrivals_total / m.mx) END AS size
FROM located, m
