-- Top 3 countries over all years split by entry mode, with stacked offsets.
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
         coalesce(m.label, d.ckey) AS country_label, d.poe, p.state, p.type,
         d.arrivals, d.arrivals_male, d.arrivals_female
  FROM dated d LEFT JOIN poe p ON p.poe = d.poe LEFT JOIN meta m ON m.key = d.ckey
  WHERE d.day IS NOT NULL
),
keyed AS (
  SELECT * FROM flow WHERE year IS NOT NULL AND region IS NOT NULL AND country IS NOT NULL
    AND country_label IS NOT NULL AND poe IS NOT NULL AND state IS NOT NULL
),
seg AS (
  SELECT substr(country_label, 1, 15) AS country_label,
         CASE WHEN contains(region, 'Asia') OR region = 'ASEAN' THEN 'Asia'
              WHEN region = 'Europe' THEN 'Europe' ELSE 'Others' END AS super_region,
         type, coalesce(sum(arrivals), 0) AS Total
  FROM keyed GROUP BY 1, 2, 3
),
tot AS (SELECT *, sum(Total) OVER (PARTITION BY country_label, super_region) AS TotalCountry FROM seg),
rk AS (SELECT *, dense_rank() OVER (ORDER BY TotalCountry DESC) AS country_rank FROM tot),
bymode AS (
  SELECT country_label, super_region, type, CAST(Total AS BIGINT) AS Total, CAST(TotalCountry AS BIGINT) AS TotalCountry,
         CAST(country_rank AS INTEGER) AS country_rank,
         CAST(sum(Total) OVER (PARTITION BY country_label, super_region ORDER BY type ASC NULLS FIRST
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - Total AS BIGINT) AS start,
         CAST(sum(Total) OVER (PARTITION BY country_label, super_region ORDER BY type ASC NULLS FIRST
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS "end"
  FROM rk WHERE country_rank <= 3
)
SELECT * FROM bymode
