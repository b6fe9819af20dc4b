-- Each tourism sector's output per year side by side, and the 2020-2023 change.
WITH vals AS (
  SELECT year(CASE WHEN regexp_full_match(g.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(g.date, '%Y-%m-%d') AS DATE) END) AS year, g.sector, s.desc_en, sum(CASE WHEN regexp_full_match(regexp_replace(g.value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(g.value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DECIMAL(38,6)) END) AS value
  FROM gdp g JOIN sectors s ON s.sector = g.sector
  WHERE year(CASE WHEN regexp_full_match(g.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(g.date, '%Y-%m-%d') AS DATE) END) BETWEEN 2020 AND 2023 AND regexp_full_match(regexp_replace(g.value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
  GROUP BY 1, 2, 3
),
ranks AS (
  SELECT CAST(year AS INTEGER) AS year, sector, desc_en, CAST(value AS DOUBLE) AS value,
         CAST(dense_rank() OVER (PARTITION BY year ORDER BY value DESC) AS INTEGER) AS rank
  FROM vals
)
SELECT desc_en, max(value) FILTER (WHERE year = 2020) AS y2020, max(value) FILTER (WHERE year = 2021) AS y2021,
       max(value) FILTER (WHERE year = 2022) AS y2022, max(value) FILTER (WHERE year = 2023) AS y2023,
       max(value) FILTER (WHERE year = 2023) - max(value) FILTER (WHERE year = 2020) AS change
FROM ranks GROUP BY desc_en
