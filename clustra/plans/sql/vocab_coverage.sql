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
), strict_counts AS (
    SELECT term, count(*) AS n FROM (SELECT unnest(strict) AS term FROM tok) GROUP BY term
), strict_ranked AS (
    SELECT term, n, row_number() OVER (ORDER BY n DESC, term) AS rank FROM strict_counts
), strict_vocab AS (
    SELECT CAST(rank - 21 AS INTEGER) AS term_id, term, n FROM strict_ranked WHERE rank > 20
), per_term AS (
    SELECT doc_id, term, count(*) AS c FROM (SELECT doc_id, unnest(strict) AS term FROM tok) GROUP BY doc_id, term
), flagged AS (
    SELECT p.doc_id, p.c, v.term_id IS NOT NULL AS in_vocab,
           p.term IN (SELECT term FROM strict_ranked WHERE rank <= 20) AS dropped
    FROM per_term p LEFT JOIN strict_vocab v USING (term)
), per_doc AS (
    SELECT doc_id,
           sum(CASE WHEN in_vocab THEN c ELSE 0 END) AS in_vocab,
           sum(CASE WHEN dropped THEN c ELSE 0 END) AS dropped,
           count(*) FILTER (WHERE in_vocab) AS distinct_in_vocab
    FROM flagged GROUP BY doc_id
)
SELECT t.doc_id, CAST(len(t.strict) AS BIGINT) AS tokens,
       CAST(coalesce(p.in_vocab, 0) AS BIGINT) AS in_vocab,
       CAST(coalesce(p.dropped, 0) AS BIGINT) AS dropped,
       CAST(coalesce(p.distinct_in_vocab, 0) AS BIGINT) AS distinct_in_vocab
FROM tok t LEFT JOIN per_doc p USING (doc_id)
