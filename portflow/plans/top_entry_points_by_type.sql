-- Top 5 entry points per year and entry type, ties kept.
WITH dated AS (
  SELECT poe, arrivals, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
  FROM arrivals WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
typed AS (
  SELECT poe,
         upper(substr(t, 1, 1)) || lower(substr(t, 2)) AS type
  FROM (SELECT poe, regexp_replace(type, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS t
        FROM poe WHERE type IS NOT NULL)
),
g AS (
  SELECT year(d.day) AS year, t.type, d.poe, coalesce(sum(d.arrivals), 0) AS total
  FROM dated d JOIN typed t ON t.poe = d.poe
  WHERE d.day IS NOT NULL
  GROUP BY 1, 2, 3
),
r AS (SELECT *, rank() OVER (PARTITION BY year, type ORDER BY total DESC) AS rnk FROM g)
SELECT CAST(year AS INTEGER) AS year, type, poe, CAST(total AS BIGINT) AS total, CAST(rnk AS INTEGER) AS rank
FROM r WHERE rnk <= 5
