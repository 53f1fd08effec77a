-- Per source: degree, floor flag, sum of non-NaN normalized weights, edge count.
WITH rows AS (
    SELECT DISTINCT src, dst, weight, recorded_at FROM similarities
), kept AS (
    SELECT * FROM rows WHERE CASE WHEN weight IS NULL OR weight < 0 THEN false ELSE true END
), degree AS (
    SELECT src, sum(CASE WHEN CAST(weight AS VARCHAR) IN ('nan', '-nan') THEN 0 WHEN weight > 0 THEN weight ELSE 0 END) AS out_degree,
           count(*) AS edges
    FROM kept GROUP BY src
)
SELECT k.src, d.out_degree, d.out_degree < 0.0001 AS floored,
       sum(CASE WHEN CAST(k.weight AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE k.weight / greatest(d.out_degree, 0.0001) END) AS row_sum,
       any_value(d.edges) AS edges
FROM kept k JOIN degree d USING (src)
GROUP BY k.src, d.out_degree
