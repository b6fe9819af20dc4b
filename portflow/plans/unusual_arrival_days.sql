-- Days on which an entry point's total is over twice outside the range of the 28 days before.
WITH d AS (SELECT poe, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day, coalesce(arrivals, 0) AS v FROM arrivals WHERE (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NOT NULL),
f AS (SELECT poe, min(day) AS first FROM d WHERE poe IS NOT NULL GROUP BY poe),
c AS (SELECT poe, first, CAST(unnest(range(first, (SELECT max(day) FROM d) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM f),
t AS (SELECT c.poe, c.first, c.day, CAST(coalesce(sum(d.v), 0) AS BIGINT) AS arrivals FROM c LEFT JOIN d ON d.poe = c.poe AND d.day = c.day GROUP BY ALL),
r AS (
  SELECT *, min(arrivals) OVER w AS lowest, max(arrivals) OVER w AS highest FROM t
  WINDOW w AS (PARTITION BY poe ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT poe, day, CASE WHEN highest > 0 AND arrivals > highest * 2 THEN 'high' ELSE 'low' END AS kind, arrivals, lowest, highest
FROM r WHERE day >= first + 28 AND ((highest > 0 AND arrivals > highest * 2) OR (lowest > 0 AND arrivals < lowest / 2.0))
