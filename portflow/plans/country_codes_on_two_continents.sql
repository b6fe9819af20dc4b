-- Codes listed under two or more continents and the arrivals they carry.
WITH dated AS (
  SELECT a.*, CAST(try_strptime(a.date, '%Y-%m-%d') AS DATE) AS day,
         upper(regexp_replace(a.country, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS ckey
  FROM arrivals a WHERE regexp_full_match(a.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
c AS (
  SELECT upper(regexp_replace(Three_Letter_Country_Code, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS country, Continent_Name FROM countries
),
multi AS (
  SELECT country, count(DISTINCT Continent_Name) AS n, list_sort(list(DISTINCT Continent_Name)) AS continents
  FROM c WHERE country IS NOT NULL AND country <> '' GROUP BY country HAVING count(DISTINCT Continent_Name) >= 2
)
SELECT m.country, CAST(m.n AS INTEGER) AS n_continents, m.continents,
       CAST(coalesce((SELECT sum(d.arrivals) FROM dated d WHERE d.day IS NOT NULL AND d.ckey = m.country), 0) AS BIGINT) AS arrivals
FROM multi m
