-- Cleaned country codes in the feed with no metadata row.
WITH dated AS (
  SELECT a.*, CAST(try_strptime(a.date, '%Y-%m-%d') AS DATE) AS day,
         upper(regexp_replace(a.country, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS ckey
  FROM arrivals a WHERE regexp_full_match(a.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
known AS (
  SELECT upper(regexp_replace(Three_Letter_Country_Code, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS k FROM countries
)
SELECT ckey AS country, CAST(count(*) AS BIGINT) AS n_rows
FROM dated WHERE day IS NOT NULL AND ckey IS NOT NULL
  AND ckey NOT IN (SELECT k FROM known WHERE k IS NOT NULL AND k <> '')
GROUP BY ckey
