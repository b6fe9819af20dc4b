-- Correlation and least-squares line of headline output on quarterly arrivals.
WITH a AS (
  SELECT CAST(date_trunc('quarter', d) AS DATE) AS Quarter, coalesce(sum(arrivals), 0) AS Tourist_Arrivals
  FROM (SELECT arrivals, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d FROM arrivals) WHERE d IS NOT NULL GROUP BY 1
),
g AS (
  SELECT CAST(date_trunc('quarter', d) AS DATE) AS Quarter, coalesce(sum(amt), 0) AS GDP
  FROM (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d, CASE WHEN regexp_full_match(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DECIMAL(38,6)) END AS amt FROM gdp WHERE series = 'abs' AND sector = 'p0')
  WHERE d IS NOT NULL GROUP BY 1
),
qs AS (
  SELECT g.Quarter, CAST(year(g.Quarter) AS INTEGER) AS Year, CAST(g.GDP AS DOUBLE) AS GDP,
         CAST(a.Tourist_Arrivals AS BIGINT) AS Tourist_Arrivals
  FROM g JOIN a ON a.Quarter = g.Quarter
),
s AS (
  SELECT count(*) AS n, var_pop(CAST(Tourist_Arrivals AS DOUBLE)) AS vx, var_pop(GDP) AS vy,
         corr(GDP, CAST(Tourist_Arrivals AS DOUBLE)) AS r,
         regr_slope(GDP, CAST(Tourist_Arrivals AS DOUBLE)) AS b,
         regr_intercept(GDP, CAST(Tourist_Arrivals AS DOUBLE)) AS i
  FROM qs
)
SELECT CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r END AS correlation,
       CASE WHEN n >= 2 AND vx > 0 THEN b END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN i END AS intercept
FROM s
