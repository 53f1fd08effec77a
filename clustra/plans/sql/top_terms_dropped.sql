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
), loose_counts AS (
    SELECT term, count(*) AS n FROM (SELECT unnest(loose) AS term FROM tok) GROUP BY term
), loose_kept AS (
    SELECT * FROM loose_counts
    WHERE term NOT IN (SELECT term FROM stop_terms WHERE list = 'loose' AND term IS NOT NULL)
), loose_ranked AS (
    SELECT term, n, row_number() OVER (ORDER BY n DESC, term) AS rank FROM loose_kept
), loose_vocab AS (
    SELECT CAST(rank - 41 AS INTEGER) AS term_id, term, n FROM loose_ranked WHERE rank > 40
), strict_counts AS (
    SELECT term, count(*) AS n FROM (SELECT unnest(strict) AS term FROM tok) GROUP BY term
), strict_ranked AS (
    SELECT term, n, row_number() OVER (ORDER BY n DESC, term) AS rank FROM strict_counts
), strict_vocab AS (
    SELECT CAST(rank - 21 AS INTEGER) AS term_id, term, n FROM strict_ranked WHERE rank > 20
)
SELECT 'loose' AS preset, CAST(rank AS INTEGER) AS rank, term, n FROM loose_ranked WHERE rank <= 40
UNION ALL
SELECT 'strict' AS preset, CAST(rank AS INTEGER) AS rank, term, n FROM strict_ranked WHERE rank <= 20
