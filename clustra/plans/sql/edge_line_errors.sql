-- Exported similarity lines that are not valid edges, with the first reason each fails.
WITH lines AS (
    SELECT DISTINCT file, line_no, line FROM edge_lines
), trimmed AS (
    SELECT file, line_no, line,
           regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
    FROM lines
), fields AS (
    SELECT *, string_split(s, ' ') AS parts FROM trimmed
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(coalesce(parts[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS src,
        CASE WHEN regexp_full_match(coalesce(parts[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS dst,
        CASE WHEN regexp_full_match(coalesce(parts[3], ''), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(parts[3] AS DOUBLE) END AS weight
    FROM fields
), classified AS (
    SELECT *,
        CASE
            WHEN s = '' THEN 'blank'
            WHEN len(parts) < 3 THEN 'field_count'
            WHEN src IS NULL OR dst IS NULL THEN 'bad_id'
            WHEN weight IS NULL OR NOT isfinite(weight) THEN 'bad_weight'
            WHEN weight < 0 THEN 'negative_weight'
        END AS reason
    FROM typed
)
SELECT file, line_no, line, reason
FROM classified
WHERE reason IS NOT NULL
