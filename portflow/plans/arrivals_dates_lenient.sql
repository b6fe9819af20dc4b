-- Every feed row with its parsed day and year (null when unreadable).
SELECT poe, country, date, arrivals, arrivals_male, arrivals_female, loaded_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day, CAST(year(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS year FROM arrivals
