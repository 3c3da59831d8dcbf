-- Every token occurrence of the documents: lines split at line breaks, tokens at single
-- spaces with trailing empty tokens dropped.
WITH docs AS (
  SELECT doc_id, string_split_regex(text, '\r\n|\n|\r') AS ls FROM documents WHERE text IS NOT NULL
), lines AS (
  SELECT doc_id, r.i AS line_no, ls[r.i + 1] AS line
  FROM docs, range(0, CAST(len(ls) AS BIGINT)) r(i)
), toks AS (
  SELECT doc_id, line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS ts
  FROM lines
)
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, line, CAST(r.i AS INTEGER) AS token_pos,
       ts[r.i + 1] AS word
FROM toks, range(0, CAST(len(ts) AS BIGINT)) r(i)
