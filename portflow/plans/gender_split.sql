-- Male and female arrivals of 2020 (all super-regions) with percentages.
WITH dated AS (
  SELECT * FROM (SELECT a.*, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day, upper(regexp_replace(a.country, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS ckey FROM arrivals a) WHERE day IS NOT NULL
),
r AS (
  SELECT *, CASE WHEN country IN ('SGP','THA','IDN','CHN','BRN','AFG','MYS','PHL','VNM','KHM','LAO','MMR','JPN','KOR') THEN 'Asia'
                 WHEN country IN ('GBR','FRA','DEU','ITA','ESP','NLD','SWE','NOR','DNK') THEN 'Europe'
                 ELSE 'Others' END AS super_region
  FROM dated WHERE year(day) = 2020
),
s AS (
  SELECT 'Male' AS Gender, sum(arrivals_male) AS total FROM r
  UNION ALL
  SELECT 'Female', sum(arrivals_female) FROM r
),
k AS (SELECT * FROM s WHERE total > 0),
split AS (
  SELECT Gender, CAST(total AS BIGINT) AS total, CAST(sum(total) OVER () AS BIGINT) AS grand_total,
         CAST(floor(total * 100.0 / sum(total) OVER () + 0.5) AS DOUBLE) AS pct
  FROM k
)
SELECT Gender, total, grand_total, pct, printf('%.1f', pct) || '%' AS pct_label FROM split
