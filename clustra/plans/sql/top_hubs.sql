-- The twenty vertices with the largest summed affinity (ties by lower id).
WITH rows AS (
    SELECT DISTINCT src, dst, weight, recorded_at FROM similarities
), usable AS (
    SELECT * FROM rows
    WHERE weight IS NOT NULL AND CAST(weight AS VARCHAR) NOT IN ('nan', '-nan') AND weight >= 0 AND src <> dst
), affinity AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, sum(weight) AS affinity, count(*) AS "rows"
    FROM usable GROUP BY 1, 2
), ends AS (
    SELECT a AS vertex, affinity FROM affinity UNION ALL SELECT b AS vertex, affinity FROM affinity
), strength AS (
    SELECT vertex, sum(affinity) AS strength, count(*) AS partners FROM ends GROUP BY vertex
), ranked AS (
    SELECT vertex, strength, partners, row_number() OVER (ORDER BY strength DESC, vertex) AS rank FROM strength
)
SELECT CAST(rank AS INTEGER) AS rank, vertex, strength, partners FROM ranked WHERE rank <= 20
