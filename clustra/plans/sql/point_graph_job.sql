-- Every pair of points of which one is among the other's ten nearest, by comparing all pairs.
WITH trimmed AS (
    SELECT DISTINCT file, line_no, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ') AS parts
    FROM point_lines
), points AS (
    SELECT row_number() OVER (ORDER BY file, line_no) - 1 AS number, list_transform(parts, lambda x: TRY_CAST(x AS DOUBLE)) AS v
    FROM trimmed
    WHERE len(parts) = 4
      AND list_bool_and(list_transform(parts, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
      AND list_bool_and(list_transform(parts, lambda x: coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))
), flat AS (
    SELECT number, v[1] AS a, v[2] AS b, v[3] AS c, v[4] AS d FROM points
), nearest AS (
    SELECT p.number, unnest(min({
        'apart': round((p.a - q.a) * (p.a - q.a) + (p.b - q.b) * (p.b - q.b) + (p.c - q.c) * (p.c - q.c) + (p.d - q.d) * (p.d - q.d), 9),
        'other': q.number}, 10)) AS hit
    FROM flat p JOIN flat q ON p.number <> q.number
    GROUP BY p.number
)
SELECT least(number, hit.other) AS src, greatest(number, hit.other) AS dst,
       1 / (1 + sqrt(min(hit.apart))) AS weight, count(*) = 2 AS mutual
FROM nearest
GROUP BY least(number, hit.other), greatest(number, hit.other)
