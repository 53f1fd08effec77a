-- Per endpoint of a usable edge: positive weight sum and edge count leaving it.
WITH rows AS (
    SELECT DISTINCT src, dst, weight, recorded_at FROM similarities
), kept AS (
    SELECT * FROM rows WHERE CASE WHEN weight IS NULL OR weight < 0 THEN false ELSE true END
), ends AS (
    SELECT src AS vertex, CASE WHEN CAST(weight AS VARCHAR) IN ('nan', '-nan') THEN 0 WHEN weight > 0 THEN weight ELSE 0 END AS w, 1 AS e FROM kept
    UNION ALL
    SELECT dst AS vertex, 0.0 AS w, 0 AS e FROM kept
)
SELECT vertex, sum(w) AS out_degree, CAST(sum(e) AS BIGINT) AS out_edges FROM ends GROUP BY vertex
