-- Valid exported points: four finite decimals separated by single spaces after trimming.
WITH lines AS (
    SELECT DISTINCT file, line_no, line FROM point_lines
), trimmed AS (
    SELECT file, line_no, line,
           regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
    FROM lines
), fields AS (
    SELECT *, string_split(s, ' ') AS parts FROM trimmed
), classified AS (
    SELECT *,
        CASE
            WHEN s = '' THEN 'blank'
            WHEN len(parts) <> 4 THEN 'field_count'
            WHEN NOT list_bool_and(list_transform(parts, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'not_a_number'
            WHEN NOT list_bool_and(list_transform(parts, lambda x: coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))) THEN 'not_finite'
        END AS reason
    FROM fields
)
SELECT file, line_no, list_transform(parts, lambda x: TRY_CAST(x AS DOUBLE)) AS features
FROM classified
WHERE reason IS NULL
