-- How many rows carry each defect of the typed similarity table.
WITH raw AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE src = dst) AS self_loop,
           count(*) FILTER (WHERE weight IS NULL) AS null_weight,
           count(*) FILTER (WHERE isnan(weight)) AS nan_weight,
           count(*) FILTER (WHERE weight < 0) AS negative_weight,
           count(*) FILTER (WHERE weight = 0) AS zero_weight
    FROM similarities
), d AS (
    SELECT DISTINCT src, dst, weight, recorded_at FROM similarities
), pairs AS (
    SELECT src, dst, count(*) AS n FROM d GROUP BY src, dst
), agg AS (
    SELECT (SELECT count(*) FROM d) AS distinct_rows, (SELECT count(*) FROM pairs) AS n_pairs,
           (SELECT coalesce(sum(p.n), 0) FROM pairs p
             WHERE p.src < p.dst AND EXISTS (SELECT 1 FROM pairs r WHERE r.src = p.dst AND r.dst = p.src)) AS both_directions
)
SELECT issue, CAST(n AS BIGINT) AS "rows" FROM (
    SELECT 'repeated_row' AS issue, raw.total - agg.distinct_rows AS n FROM raw, agg
    UNION ALL SELECT 'self_loop', self_loop FROM raw
    UNION ALL SELECT 'null_weight', null_weight FROM raw
    UNION ALL SELECT 'nan_weight', nan_weight FROM raw
    UNION ALL SELECT 'negative_weight', negative_weight FROM raw
    UNION ALL SELECT 'zero_weight', zero_weight FROM raw
    UNION ALL SELECT 'parallel', agg.distinct_rows - agg.n_pairs FROM agg
    UNION ALL SELECT 'both_directions', both_directions FROM agg
)
