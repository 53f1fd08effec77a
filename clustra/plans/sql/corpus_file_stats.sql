-- Documents: one row per doc_id (rows loaded twice are copies). Text is lower-cased
-- with the Unicode full mapping (İ gives i and a combining dot; a word-final Σ gives ς),
-- then split at U+0020 only.
WITH docs AS (
    SELECT DISTINCT doc_id, file, line_no, text, loaded_at FROM doc_lines
), lowered AS (
    SELECT doc_id, file, line_no, loaded_at, text,
           lower(regexp_replace(replace(coalesce(text, ''), 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}\p{Lt}][''.:·‘’\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}]*)Σ([''.:·‘’\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}]*)([^''.:·‘’\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}\p{Lu}\p{Ll}\p{Lt}]|$)', '\1ς\2\3', 'g')) AS low
    FROM docs
), split AS (
    SELECT doc_id, file, line_no, loaded_at, text,
           list_filter(string_split(low, ' '), lambda x: x <> '') AS all_tokens
    FROM lowered
), tok AS (
    SELECT doc_id, file, line_no, loaded_at, text, all_tokens,
           list_filter(all_tokens, lambda x: length(x) >= 3) AS loose,
           list_filter(all_tokens, lambda x: regexp_full_match(x, '\p{L}{4,}')) AS strict
    FROM split
), terms AS (
    SELECT file, count(DISTINCT term) AS distinct_terms
    FROM (SELECT file, unnest(loose) AS term FROM tok) GROUP BY file
)
SELECT t.file, split_part(t.file, '/', 2) AS corpus,
       count(*) AS docs,
       count(*) FILTER (WHERE len(t.loose) = 0) AS empty_docs,
       CAST(sum(len(t.loose)) AS BIGINT) AS tokens,
       CAST(coalesce(any_value(x.distinct_terms), 0) AS BIGINT) AS distinct_terms,
       min(t.loaded_at) AS first_loaded, max(t.loaded_at) AS last_loaded
FROM tok t LEFT JOIN terms x USING (file)
GROUP BY t.file
