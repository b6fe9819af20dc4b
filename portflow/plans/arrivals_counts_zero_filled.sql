-- Every feed row with null counts turned into 0.
SELECT poe, country, date, coalesce(arrivals, 0) AS arrivals, coalesce(arrivals_male, 0) AS arrivals_male,
       coalesce(arrivals_female, 0) AS arrivals_female, loaded_at
FROM arrivals
