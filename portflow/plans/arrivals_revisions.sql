-- Each month's total as known at the end of each month in which rows of it were loaded.
WITH v AS (
  SELECT DISTINCT upper(regexp_replace(country, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS ckey, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day, *
  FROM arrivals WHERE (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NOT NULL AND poe IS NOT NULL AND arrivals >= 0 AND coalesce(regexp_full_match(upper(regexp_replace(country, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')), '[A-Z]{3}'), FALSE)
),
steps AS (SELECT DISTINCT date_trunc('month', day) AS month, date_trunc('month', loaded_at) AS loaded_month FROM v),
known AS (
  SELECT s.month, s.loaded_month, v.arrivals, v.loaded_at,
         max(v.loaded_at) OVER (PARTITION BY s.month, s.loaded_month, v.poe, v.ckey, v.day) AS latest
  FROM steps s JOIN v ON date_trunc('month', v.day) = s.month AND date_trunc('month', v.loaded_at) <= s.loaded_month
),
totals AS (SELECT month, loaded_month, CAST(sum(arrivals) AS BIGINT) AS total FROM known WHERE loaded_at = latest GROUP BY ALL)
SELECT CAST(month AS DATE) AS month, CAST(loaded_month AS DATE) AS loaded_month, total,
       total - lag(total) OVER (PARTITION BY month ORDER BY loaded_month) AS change
FROM totals
