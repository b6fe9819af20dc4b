-- Monthly arrivals and gender totals by entry-point type.
WITH dated AS (
  SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
  FROM arrivals WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
typed AS (
  SELECT poe, upper(substr(t, 1, 1)) || lower(substr(t, 2)) AS type
  FROM (SELECT poe, regexp_replace(type, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS t FROM poe)
)
SELECT CAST(date_trunc('month', d.day) AS DATE) AS month, t.type,
       CAST(coalesce(sum(d.arrivals), 0) AS BIGINT) AS arrivals,
       CAST(coalesce(sum(d.arrivals_male), 0) AS BIGINT) AS male,
       CAST(coalesce(sum(d.arrivals_female), 0) AS BIGINT) AS female
FROM dated d LEFT JOIN typed t ON t.poe = d.poe
WHERE d.day IS NOT NULL
GROUP BY 1, 2
