-- Twenty steps of degree-started power iteration on the row-normalized affinity graph.
WITH rows AS (
    SELECT DISTINCT src, dst, weight, recorded_at FROM similarities
), usable AS (
    SELECT * FROM rows
    WHERE weight IS NOT NULL AND CAST(weight AS VARCHAR) NOT IN ('nan', '-nan') AND weight >= 0 AND src <> dst
), affinity AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, sum(weight) AS affinity, count(*) AS "rows"
    FROM usable GROUP BY 1, 2
), sym AS (
    SELECT a AS u, b AS v, affinity AS w FROM affinity UNION ALL SELECT b AS u, a AS v, affinity AS w FROM affinity
), degree AS (
    SELECT u, sum(w) AS d FROM sym GROUP BY u
), matrix AS (
    SELECT s.u, s.v, s.w / greatest(g.d, 0.0001) AS w FROM sym s JOIN degree g USING (u)
), v0 AS (
    SELECT u AS v, d / (SELECT sum(d) FROM degree) AS x FROM degree
), v1 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v0 p ON m.v = p.v GROUP BY m.u
), v2 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v1 p ON m.v = p.v GROUP BY m.u
), v3 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v2 p ON m.v = p.v GROUP BY m.u
), v4 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v3 p ON m.v = p.v GROUP BY m.u
), v5 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v4 p ON m.v = p.v GROUP BY m.u
), v6 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v5 p ON m.v = p.v GROUP BY m.u
), v7 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v6 p ON m.v = p.v GROUP BY m.u
), v8 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v7 p ON m.v = p.v GROUP BY m.u
), v9 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v8 p ON m.v = p.v GROUP BY m.u
), v10 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v9 p ON m.v = p.v GROUP BY m.u
), v11 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v10 p ON m.v = p.v GROUP BY m.u
), v12 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v11 p ON m.v = p.v GROUP BY m.u
), v13 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v12 p ON m.v = p.v GROUP BY m.u
), v14 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v13 p ON m.v = p.v GROUP BY m.u
), v15 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v14 p ON m.v = p.v GROUP BY m.u
), v16 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v15 p ON m.v = p.v GROUP BY m.u
), v17 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v16 p ON m.v = p.v GROUP BY m.u
), v18 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v17 p ON m.v = p.v GROUP BY m.u
), v19 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v18 p ON m.v = p.v GROUP BY m.u
), v20 AS (
    SELECT m.u AS v, sum(m.w * p.x) AS x FROM matrix m JOIN v19 p ON m.v = p.v GROUP BY m.u
)
SELECT v AS vertex, x / (SELECT sum(abs(x)) FROM v20) AS value FROM v20
