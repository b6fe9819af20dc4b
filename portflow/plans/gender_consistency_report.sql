-- Per entry point and year, how often gender counts fail to add up to the total.
WITH dated AS (
  SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
  FROM arrivals WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND poe IS NOT NULL
),
c AS (
  SELECT poe, year(day) AS year,
         (arrivals IS NOT NULL AND arrivals_male IS NOT NULL AND arrivals_female IS NOT NULL) AS checked,
         abs(arrivals_male + arrivals_female - arrivals) AS gap
  FROM dated WHERE day IS NOT NULL
)
SELECT poe, CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE checked) AS BIGINT) AS n_checked,
       CAST(count(*) FILTER (WHERE checked AND gap <> 0) AS BIGINT) AS n_mismatch,
       CAST(coalesce(sum(gap) FILTER (WHERE checked), 0) AS BIGINT) AS abs_gap
FROM c GROUP BY 1, 2
