-- One row per distinct delivered line with its number of copies.
SELECT poe, country, date, arrivals, arrivals_male, arrivals_female, loaded_at, CAST(count(*) AS BIGINT) AS n_copies FROM arrivals GROUP BY ALL
