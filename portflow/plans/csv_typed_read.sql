-- The output table with a typed date and value; unreadable values are null.
SELECT series, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, sector,
       CASE WHEN regexp_full_match(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DECIMAL(38,6)) AS DOUBLE) END AS value, method
FROM gdp
