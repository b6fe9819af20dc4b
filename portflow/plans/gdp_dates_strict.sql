-- The output table with dates typed (every non-null date is readable).
SELECT series, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, sector, value, method FROM gdp
