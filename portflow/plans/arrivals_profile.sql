-- Row count, distinct raw texts, null counts and the load-time range of the feed.
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT poe) AS BIGINT) AS distinct_poe,
       CAST(count(DISTINCT country) AS BIGINT) AS distinct_country, CAST(count(DISTINCT date) AS BIGINT) AS distinct_date,
       CAST(count(*) FILTER (WHERE arrivals IS NULL) AS BIGINT) AS null_arrivals,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM arrivals
