-- Feed rows failing validation with the first failing check.
SELECT * FROM (
  SELECT poe, country, date, arrivals, arrivals_male, arrivals_female, loaded_at,
         CASE WHEN (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 'bad_date'
              WHEN poe IS NULL THEN 'no_poe'
              WHEN coalesce(NOT regexp_full_match(upper(regexp_replace(country, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')), '[A-Z]{3}'), TRUE) THEN 'bad_country'
              WHEN arrivals IS NULL OR arrivals < 0 THEN 'bad_count' END AS reason
  FROM arrivals
) WHERE reason IS NOT NULL
