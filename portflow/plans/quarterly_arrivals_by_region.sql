-- Quarterly arrivals per region with calendar QoQ and YoY growth.
WITH dated AS (
  SELECT a.*, CAST(try_strptime(a.date, '%Y-%m-%d') AS DATE) AS day,
         upper(regexp_replace(a.country, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS ckey
  FROM arrivals a WHERE regexp_full_match(a.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
meta_all AS (
  SELECT upper(regexp_replace(Three_Letter_Country_Code, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS key, Continent_Name AS region,
         regexp_replace(split_part(Country_Name, ',', 1), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS label, Country_Name AS name
  FROM countries WHERE trim(Three_Letter_Country_Code) <> ''
),
meta AS (SELECT key, region, label FROM meta_all),
flow AS (
  SELECT d.day, coalesce(m.region, 'Other') AS region, d.ckey AS country, coalesce(m.label, d.ckey) AS country_label,
         d.poe, p.state, d.arrivals
  FROM dated d LEFT JOIN poe p ON p.poe = d.poe LEFT JOIN meta m ON m.key = d.ckey
  WHERE d.day IS NOT NULL
),
keyed AS (
  SELECT * FROM flow WHERE country IS NOT NULL AND country_label IS NOT NULL AND poe IS NOT NULL AND state IS NOT NULL
),
g AS (
  SELECT region, CAST(date_trunc('quarter', day) AS DATE) AS quarter, coalesce(sum(arrivals), 0) AS arrivals
  FROM keyed GROUP BY 1, 2
)
SELECT a.region, a.quarter, CAST(a.arrivals AS BIGINT) AS arrivals,
       (a.arrivals / nullif(q.arrivals, 0) - 1) * 100 AS qoq_pct,
       (a.arrivals / nullif(y.arrivals, 0) - 1) * 100 AS yoy_pct
FROM g a
LEFT JOIN g q ON q.region = a.region AND q.quarter = CAST(a.quarter - INTERVAL 3 MONTH AS DATE)
LEFT JOIN g y ON y.region = a.region AND y.quarter = CAST(a.quarter - INTERVAL 12 MONTH AS DATE)
