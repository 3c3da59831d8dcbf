-- Occurrences of every distinct token.
SELECT word, count(*) AS n FROM doc_tokens GROUP BY word
