-- Yearly rank of each entry point and its move since the previous year.
WITH dated AS (
  SELECT poe, arrivals, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
  FROM arrivals WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND poe IS NOT NULL
),
g AS (
  SELECT poe, year(day) AS year, coalesce(sum(arrivals), 0) AS total
  FROM dated WHERE day IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY total DESC) AS rnk FROM g)
SELECT a.poe, CAST(a.year AS INTEGER) AS year, CAST(a.total AS BIGINT) AS total,
       CAST(a.rnk AS INTEGER) AS rank, CAST(b.rnk AS INTEGER) AS prev_rank,
       CAST(b.rnk - a.rnk AS INTEGER) AS rank_change
FROM r a LEFT JOIN r b ON b.poe = a.poe AND b.year = a.year - 1
