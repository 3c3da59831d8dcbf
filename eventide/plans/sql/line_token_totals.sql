-- Running totals keyed by whole line text, one per token.
SELECT doc_id, line_no, token_pos, line,
       row_number() OVER (PARTITION BY line ORDER BY doc_id, line_no, token_pos) AS running_total
FROM doc_tokens
