-- Headline output per quarter by method, with the discrepancy.
WITH typed AS (
  SELECT series, method, regexp_replace(sector, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS sector, CAST(date_trunc('quarter', CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS DATE) AS quarter,
         CASE WHEN regexp_full_match(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DECIMAL(38,6)) END AS amount
  FROM gdp WHERE regexp_full_match(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') AND (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NOT NULL
)
SELECT quarter,
       CAST(sum(amount) FILTER (WHERE method = 'production') AS DOUBLE) AS production,
       CAST(sum(amount) FILTER (WHERE method = 'expenditure') AS DOUBLE) AS expenditure,
       CAST(sum(amount) FILTER (WHERE method = 'production') - sum(amount) FILTER (WHERE method = 'expenditure') AS DOUBLE) AS discrepancy
FROM typed WHERE series = 'abs' AND sector = 'p0' GROUP BY quarter
