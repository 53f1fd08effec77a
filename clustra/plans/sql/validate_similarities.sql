-- Distinct similarity rows with a null or negative weight.
WITH rows AS (
    SELECT DISTINCT src, dst, weight, recorded_at FROM similarities
)
SELECT src, dst, weight, recorded_at,
       CASE WHEN weight IS NULL THEN 'null_weight' ELSE 'negative_weight' END AS problem
FROM rows WHERE weight IS NULL OR weight < 0
