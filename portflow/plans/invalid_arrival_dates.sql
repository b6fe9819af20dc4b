-- Feed rows whose date cannot be read.
SELECT poe, country, date, arrivals, arrivals_male, arrivals_female, loaded_at FROM arrivals WHERE (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NULL
