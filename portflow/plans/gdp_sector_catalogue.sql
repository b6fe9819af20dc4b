-- Distinct (method, sector) pairs of the output table with catalogue labels.
WITH pairs AS (
  SELECT method, regexp_replace(sector, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS sector, CAST(count(*) AS BIGINT) AS n_rows FROM gdp GROUP BY 1, 2
),
labels AS (
  SELECT method, code, desc_en, desc_bm FROM (
    SELECT method, regexp_replace(code, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS code, desc_en, desc_bm,
           row_number() OVER (PARTITION BY method, regexp_replace(code, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') ORDER BY desc_en, desc_bm) AS rn
    FROM gdp_lookup) WHERE rn = 1
)
SELECT p.method, p.sector, p.n_rows, l.desc_en, l.desc_bm
FROM pairs p LEFT JOIN labels l ON l.method = p.method AND l.code = p.sector
