-- Visitors lost or counted again at each stage between the feed and the flow total.
WITH m AS (SELECT upper(regexp_replace(Three_Letter_Country_Code, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS k, count(*) AS n FROM countries GROUP BY 1 HAVING k <> ''),
r AS (
  SELECT coalesce(a.arrivals, 0) AS v, coalesce(m.n, 1) AS n,
         CASE WHEN (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 2 WHEN a.country IS NULL THEN 3 WHEN p.poe IS NULL THEN 4 WHEN p.state IS NULL THEN 5 ELSE 7 END AS s
  FROM arrivals a LEFT JOIN poe p ON p.poe = a.poe LEFT JOIN m ON m.k = upper(regexp_replace(a.country, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'))
),
t AS (
  SELECT 1 AS step, v AS visitors FROM r UNION ALL SELECT s, -v FROM r WHERE s < 6
  UNION ALL SELECT 6, v * (n - 1) FROM r WHERE s = 7 AND n > 1 UNION ALL SELECT 7, v * n FROM r WHERE s = 7
)
SELECT CAST(g.step AS INTEGER) AS step, g.stage, CAST(count(t.step) AS BIGINT) AS n_rows, CAST(coalesce(sum(t.visitors), 0) AS BIGINT) AS visitors
FROM (VALUES (1, 'feed'), (2, 'bad_date'), (3, 'no_country'), (4, 'unknown_entry_point'), (5, 'no_state'), (6, 'counted_again'), (7, 'published')) g(step, stage)
LEFT JOIN t ON t.step = g.step GROUP BY g.step, g.stage
