-- Yearly change of each entry point's arrivals: overall growth, mix of countries, and the rest.
WITH r AS (SELECT poe, upper(regexp_replace(country, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS c, year(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS y, coalesce(arrivals, 0) AS n FROM arrivals WHERE poe IS NOT NULL AND (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NOT NULL),
g AS (SELECT b.y, b.n / a.n - 1 AS g FROM (SELECT y, sum(n) AS n FROM r GROUP BY y) b JOIN (SELECT y, sum(n) AS n FROM r GROUP BY y) a ON a.y = b.y - 1 WHERE a.n <> 0),
cg AS (SELECT g.y, k.c, (SELECT coalesce(sum(n), 0) FROM r WHERE r.y = g.y AND r.c IS NOT DISTINCT FROM k.c) AS now, (SELECT coalesce(sum(n), 0) FROM r WHERE r.y = g.y - 1 AND r.c IS NOT DISTINCT FROM k.c) AS before FROM g CROSS JOIN (SELECT DISTINCT c FROM r) k),
m AS (SELECT r.poe, g.y, sum(CASE WHEN cg.before <> 0 THEN r.n * (cg.now / cg.before - 1 - g.g) ELSE 0 END) AS mix FROM r JOIN g ON r.y = g.y - 1 JOIN cg ON cg.y = g.y AND cg.c IS NOT DISTINCT FROM r.c GROUP BY r.poe, g.y),
t AS (SELECT r.poe, g.y, g.g, sum(CASE WHEN r.y = g.y - 1 THEN n ELSE 0 END) AS previous, sum(CASE WHEN r.y = g.y THEN n ELSE 0 END) AS arrivals FROM r JOIN g ON r.y IN (g.y - 1, g.y) GROUP BY r.poe, g.y, g.g)
SELECT t.poe, CAST(t.y AS INT) AS year, CAST(previous AS BIGINT) AS previous, CAST(arrivals AS BIGINT) AS arrivals, CAST(previous * g AS DOUBLE) AS overall_part, CAST(coalesce(mix, 0) AS DOUBLE) AS mix_part, CAST(arrivals - previous - previous * g - coalesce(mix, 0) AS DOUBLE) AS own_part
FROM t LEFT JOIN m ON m.poe = t.poe AND m.y = t.y
