-- Country metadata reduced to one row per cleaned three-letter code.
WITH c AS (
  SELECT upper(regexp_replace(Three_Letter_Country_Code, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS code, Continent_Name, Country_Name FROM countries
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY Continent_Name, Country_Name) AS rn,
         count(*) OVER (PARTITION BY code) AS n
  FROM c WHERE code IS NOT NULL AND code <> ''
)
SELECT code, Continent_Name AS continent, Country_Name AS country_name,
       regexp_replace(split_part(Country_Name, ',', 1), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS short_name, CAST(n AS BIGINT) AS n_listings
FROM r WHERE rn = 1
