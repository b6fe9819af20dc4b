-- Each source country's arrivals and share of the year's arrivals.
WITH dated AS (
  SELECT * FROM (SELECT a.*, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day, upper(regexp_replace(a.country, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS ckey FROM arrivals a) WHERE day IS NOT NULL
),
g AS (SELECT CAST(year(day) AS INTEGER) AS year, ckey AS country, coalesce(sum(arrivals), 0) AS arrivals
      FROM dated WHERE country IS NOT NULL GROUP BY 1, 2)
SELECT year, country, CAST(arrivals AS BIGINT) AS arrivals,
       arrivals / nullif(sum(arrivals) OVER (PARTITION BY year), 0) AS share
FROM g
