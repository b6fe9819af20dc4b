-- Caption lines of the rank-1 entry points of 2023.
WITH dated AS (
  SELECT poe, arrivals, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
  FROM arrivals WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
per_poe AS (
  SELECT poe, coalesce(sum(arrivals), 0) AS total
  FROM dated WHERE year(day) = 2023 GROUP BY poe
),
ranked AS (SELECT poe, total, rank() OVER (ORDER BY total DESC) AS rnk FROM per_poe)
SELECT r.poe, 'Top POE (2023)' AS titleLine, r.poe AS nameLine,
       format('{:,}', CAST(r.total AS BIGINT)) || ' arrivals • ' || coalesce(p.type, '') AS metaLine,
       CASE WHEN r.poe = 'Bangunan Sultan Iskandar'
            THEN 'It is the busiest land crossing linking Malaysia and Singapore.'
            ELSE 'It is main land connection between Malaysia and Thailand.' END AS descLine
FROM ranked r LEFT JOIN poe p ON p.poe = r.poe
WHERE r.rnk = 1
