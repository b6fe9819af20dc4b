-- Total arrivals per country and entry point over all years.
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
  SELECT CAST(year(d.day) AS INTEGER) AS year, coalesce(m.region, 'Other') AS region, d.ckey AS country,
         coalesce(m.label, d.ckey) AS country_label, d.poe, p.state,
         d.arrivals, d.arrivals_male, d.arrivals_female
  FROM dated d LEFT JOIN poe p ON p.poe = d.poe LEFT JOIN meta m ON m.key = d.ckey
  WHERE d.day IS NOT NULL
),
keyed AS (
  SELECT * FROM flow WHERE year IS NOT NULL AND region IS NOT NULL AND country IS NOT NULL
    AND country_label IS NOT NULL AND poe IS NOT NULL AND state IS NOT NULL
),
detail AS (
  SELECT year, region, country, country_label, poe, state,
         CAST(coalesce(sum(arrivals), 0) AS BIGINT) AS total_arrivals,
         CAST(coalesce(sum(arrivals_male), 0) AS BIGINT) AS male_arrivals,
         CAST(coalesce(sum(arrivals_female), 0) AS BIGINT) AS female_arrivals
  FROM keyed GROUP BY year, region, country, country_label, poe, state
)
SELECT country, country_label, poe, state, CAST(sum(total_arrivals) AS BIGINT) AS total_arrivals
FROM detail GROUP BY country, country_label, poe, state
