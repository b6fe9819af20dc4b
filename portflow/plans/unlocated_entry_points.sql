-- Entry points without a full coordinate and the arrivals they carry.
WITH dated AS (
  SELECT poe, arrivals FROM arrivals
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
)
SELECT p.poe, p.state, p.type,
       CAST(coalesce((SELECT sum(d.arrivals) FROM dated d WHERE d.poe = p.poe), 0) AS BIGINT) AS arrivals
FROM poe p WHERE p.lat IS NULL OR p.long IS NULL
