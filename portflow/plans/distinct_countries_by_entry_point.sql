-- Distinct cleaned source-country codes and rows per entry point and year.
WITH dated AS (
  SELECT poe, country, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
  FROM arrivals WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND poe IS NOT NULL
)
SELECT poe, CAST(year(day) AS INTEGER) AS year,
       CAST(count(DISTINCT upper(regexp_replace(country, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'))) AS BIGINT) AS n_countries,
       CAST(count(*) AS BIGINT) AS n_rows
FROM dated WHERE day IS NOT NULL GROUP BY 1, 2
