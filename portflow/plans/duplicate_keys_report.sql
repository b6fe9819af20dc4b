-- Keys (poe, country, day) carried by two or more rows.
WITH dated AS (
  SELECT * FROM (SELECT a.*, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day, upper(regexp_replace(a.country, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS ckey FROM arrivals a) WHERE day IS NOT NULL
)
SELECT poe, ckey AS country, day, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT arrivals) AS BIGINT) AS n_distinct_arrivals,
       min(arrivals) AS min_arrivals, max(arrivals) AS max_arrivals,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM dated WHERE poe IS NOT NULL AND country IS NOT NULL
GROUP BY poe, ckey, day HAVING count(*) >= 2
