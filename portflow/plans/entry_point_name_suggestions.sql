-- Known entry points within two edits of each unknown delivered name.
WITH u AS (SELECT poe, CAST(coalesce(sum(arrivals), 0) AS BIGINT) AS visitors FROM arrivals
           WHERE poe IS NOT NULL AND poe NOT IN (SELECT poe FROM poe) GROUP BY poe),
c AS (SELECT *, lower(regexp_replace(trim(regexp_replace(poe, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')), ' +', ' ', 'g')) AS name FROM u),
k AS (SELECT poe AS suggestion, lower(regexp_replace(trim(regexp_replace(poe, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')), ' +', ' ', 'g')) AS known FROM poe)
SELECT c.poe AS delivered_poe, k.suggestion, CAST(levenshtein(name, known) AS INTEGER) AS edits, visitors
FROM c LEFT JOIN k ON levenshtein(name, known) <= 2
