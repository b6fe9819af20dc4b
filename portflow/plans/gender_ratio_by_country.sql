-- Male share per source country and year over rows reporting both genders.
WITH dated AS (
  SELECT * FROM (SELECT a.*, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day, upper(regexp_replace(a.country, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS ckey FROM arrivals a) WHERE day IS NOT NULL
)
SELECT ckey AS country, CAST(year(day) AS INTEGER) AS year,
       CAST(coalesce(sum(arrivals_male) FILTER (WHERE arrivals_male IS NOT NULL AND arrivals_female IS NOT NULL), 0) AS BIGINT) AS male,
       CAST(coalesce(sum(arrivals_female) FILTER (WHERE arrivals_male IS NOT NULL AND arrivals_female IS NOT NULL), 0) AS BIGINT) AS female,
       coalesce(sum(arrivals_male) FILTER (WHERE arrivals_male IS NOT NULL AND arrivals_female IS NOT NULL), 0)
         / nullif(coalesce(sum(arrivals_male + arrivals_female) FILTER (WHERE arrivals_male IS NOT NULL AND arrivals_female IS NOT NULL), 0), 0) AS male_share,
       CAST(count(*) FILTER (WHERE arrivals_male IS NULL OR arrivals_female IS NULL) AS BIGINT) AS rows_without_gender
FROM dated WHERE country IS NOT NULL GROUP BY 1, 2
