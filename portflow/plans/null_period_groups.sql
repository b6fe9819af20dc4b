-- Rows of each quarterly series with no usable period, and their total.
SELECT 'arrivals' AS source, CAST(count(*) AS BIGINT) AS n_rows, CAST(coalesce(sum(arrivals), 0) AS DOUBLE) AS total
FROM arrivals WHERE (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NULL
UNION ALL
SELECT 'gdp', CAST(count(*) AS BIGINT), CAST(coalesce(sum(CASE WHEN regexp_full_match(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DECIMAL(38,6)) END), 0) AS DOUBLE)
FROM gdp WHERE series = 'abs' AND sector = 'p0' AND (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NULL
