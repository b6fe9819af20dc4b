-- Row count and distinct raw values of the output table.
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT series) AS BIGINT) AS distinct_series,
       CAST(count(DISTINCT sector) AS BIGINT) AS distinct_sectors, CAST(count(DISTINCT date) AS BIGINT) AS distinct_dates,
       CAST(count(DISTINCT method) AS BIGINT) AS distinct_methods
FROM gdp
