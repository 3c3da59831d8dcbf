-- Running count of each word over token occurrences in document, line and position order.
SELECT doc_id, line_no, token_pos, word,
       row_number() OVER (PARTITION BY word ORDER BY doc_id, line_no, token_pos) AS running_count
FROM doc_tokens
