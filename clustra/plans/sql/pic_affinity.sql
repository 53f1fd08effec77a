-- Undirected pairs with the summed weight of their usable rows.
WITH rows AS (
    SELECT DISTINCT src, dst, weight, recorded_at FROM similarities
), usable AS (
    SELECT * FROM rows
    WHERE weight IS NOT NULL AND CAST(weight AS VARCHAR) NOT IN ('nan', '-nan') AND weight >= 0 AND src <> dst
), affinity AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, sum(weight) AS affinity, count(*) AS "rows"
    FROM usable GROUP BY 1, 2
)
SELECT a, b, affinity, "rows" FROM affinity
