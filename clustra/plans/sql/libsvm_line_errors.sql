-- libsvm lines that are not valid labelled sparse vectors, with the first reason each fails.

WITH lines AS (
    SELECT DISTINCT file, line_no, line FROM sparse_lines
), trimmed AS (
    SELECT file, line_no, line,
           regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
    FROM lines
), fields AS (
    SELECT *, regexp_split_to_array(s, ' +') AS parts FROM trimmed
), pairs AS (
    SELECT *,
        CASE WHEN regexp_full_match(parts[1], '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(parts[1] AS DOUBLE) END AS label,
        parts[2:] AS p
    FROM fields
), typed AS (
    SELECT *,
        list_transform(p, lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
        list_transform(p, lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS val
    FROM pairs
), classified AS (
    SELECT *,
        CASE
            WHEN s = '' THEN 'blank'
            WHEN starts_with(s, '#') THEN 'comment'
            WHEN label IS NULL OR NOT isfinite(label) THEN 'bad_label'
            WHEN NOT coalesce(list_bool_and(list_transform(p, lambda x:
                    regexp_full_match(x, '[+-]?[0-9]+:[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND TRY_CAST(split_part(x, ':', 1) AS INTEGER) IS NOT NULL
                    AND coalesce(isfinite(TRY_CAST(split_part(x, ':', 2) AS DOUBLE)), false))), true) THEN 'bad_pair'
            WHEN coalesce(list_bool_or(list_transform(idx, lambda i: i < 1)), false) THEN 'index_zero'
            WHEN coalesce(list_bool_or(list_transform(range(2, len(idx) + 1), lambda k: idx[k] <= idx[k - 1])), false) THEN 'index_order'
        END AS reason
    FROM typed
)
SELECT file, line_no, line, reason
FROM classified
WHERE reason IS NOT NULL
