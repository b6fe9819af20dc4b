-- Rows, visitors and largest lag per load-lag bucket.
WITH d AS (
  SELECT arrivals, CAST(timezone('UTC', loaded_at) AS DATE) - day AS lag
  FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM arrivals) WHERE day IS NOT NULL
)
SELECT CASE WHEN lag < 0 THEN 'early' WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30'
            WHEN lag <= 90 THEN '31-90' WHEN lag <= 365 THEN '91-365' ELSE '>365' END AS bucket,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(coalesce(sum(arrivals), 0) AS BIGINT) AS arrivals,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM d GROUP BY 1
