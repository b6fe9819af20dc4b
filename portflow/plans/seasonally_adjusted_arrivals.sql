-- Monthly arrivals per entry point, 2019 to 2024, over the season of 2019, 2023 and 2024.
WITH r AS (SELECT poe, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d, coalesce(arrivals, 0) AS n FROM arrivals WHERE poe IS NOT NULL),
p AS (SELECT DISTINCT poe FROM r WHERE year(d) BETWEEN 2019 AND 2024),
m AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
a AS (SELECT poe, date_trunc('month', d) AS month, sum(n) AS n FROM r GROUP BY ALL),
s AS (SELECT poe, month(d) AS k, sum(n) AS n FROM r WHERE year(d) IN (2019, 2023, 2024) GROUP BY ALL),
f AS (SELECT p.poe, m.month, CAST(coalesce(a.n, 0) AS BIGINT) AS arrivals, CAST(coalesce(s.n, 0) AS DOUBLE) / nullif((SELECT sum(n) FROM s z WHERE z.poe = p.poe) / 12, 0) AS season
  FROM p CROSS JOIN m LEFT JOIN a ON a.poe = p.poe AND a.month = m.month LEFT JOIN s ON s.poe = p.poe AND s.k = month(m.month))
SELECT poe, month, arrivals, season, arrivals / nullif(season, 0) AS adjusted FROM f
