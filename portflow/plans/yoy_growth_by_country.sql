-- Yearly arrivals per source country with growth against the previous year.
WITH dated AS (
  SELECT * FROM (SELECT a.*, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day, upper(regexp_replace(a.country, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS ckey FROM arrivals a) WHERE day IS NOT NULL
),
g AS (SELECT ckey AS country, CAST(year(day) AS INTEGER) AS year, coalesce(sum(arrivals), 0) AS arrivals
      FROM dated WHERE country IS NOT NULL GROUP BY 1, 2)
SELECT a.country, a.year, CAST(a.arrivals AS BIGINT) AS arrivals,
       (a.arrivals / nullif(b.arrivals, 0) - 1) * 100 AS yoy_pct
FROM g a LEFT JOIN g b ON b.country = a.country AND b.year = a.year - 1
