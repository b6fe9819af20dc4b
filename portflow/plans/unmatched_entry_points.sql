-- Entry-point names in the feed with no entry-point row.
WITH dated AS (
  SELECT a.*, CAST(try_strptime(a.date, '%Y-%m-%d') AS DATE) AS day,
         upper(regexp_replace(a.country, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS ckey
  FROM arrivals a WHERE regexp_full_match(a.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT poe, CAST(count(*) AS BIGINT) AS n_rows
FROM dated WHERE day IS NOT NULL AND poe IS NOT NULL AND poe NOT IN (SELECT poe FROM poe WHERE poe IS NOT NULL)
GROUP BY poe
