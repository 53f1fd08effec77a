-- Documents numbered from 0 in (file, line_no, doc_id) order; copies count once.
WITH docs AS (SELECT DISTINCT doc_id, file, line_no FROM doc_lines)
SELECT doc_id, row_number() OVER (ORDER BY file, line_no, doc_id) - 1 AS seq FROM docs
