-- Yearly arrivals per state of entry and the number of entry points used.
WITH dated AS (
  SELECT poe, arrivals, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
  FROM arrivals WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT p.state, CAST(year(d.day) AS INTEGER) AS year, CAST(coalesce(sum(d.arrivals), 0) AS BIGINT) AS arrivals,
       CAST(count(DISTINCT d.poe) AS BIGINT) AS n_entry_points
FROM dated d LEFT JOIN poe p ON p.poe = d.poe
WHERE d.day IS NOT NULL
GROUP BY 1, 2
