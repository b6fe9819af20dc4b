-- The aligned quarterly series with each side's growth over four rows, before the join.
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
ag AS (SELECT Quarter, (Tourist_Arrivals / nullif(lag(Tourist_Arrivals, 4) OVER (ORDER BY Quarter), 0) - 1) * 100 AS t FROM a),
gg AS (SELECT Quarter, (CAST(GDP AS DOUBLE) / nullif(CAST(lag(GDP, 4) OVER (ORDER BY Quarter) AS DOUBLE), 0) - 1) * 100 AS g FROM g)
SELECT qs.*, ag.t AS Tourism_YoY_pct, gg.g AS GDP_YoY_pct
FROM qs JOIN ag ON ag.Quarter = qs.Quarter JOIN gg ON gg.Quarter = qs.Quarter
