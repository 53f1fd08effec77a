-- Every usable distinct edge with its weight over the floored out-degree of its source.
-- (NaN is recognised by its text form: a numeric test can be folded away by the optimizer.)
WITH rows AS (
    SELECT DISTINCT src, dst, weight, recorded_at FROM similarities
), kept AS (
    SELECT * FROM rows WHERE CASE WHEN weight IS NULL OR weight < 0 THEN false ELSE true END
), degree AS (
    SELECT src, sum(CASE WHEN CAST(weight AS VARCHAR) IN ('nan', '-nan') THEN 0 WHEN weight > 0 THEN weight ELSE 0 END) AS out_degree,
           count(*) AS edges
    FROM kept GROUP BY src
)
SELECT k.src, k.dst, k.weight, k.recorded_at, k.weight / greatest(d.out_degree, 0.0001) AS norm_weight
FROM kept k JOIN degree d USING (src)
