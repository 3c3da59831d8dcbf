-- Typed columns from the first row of every listing-score change message.
SELECT src_partition, src_offset,
       json_extract_string(d0, '$.ID') AS id, json_extract_string(d0, '$.WORKER_ID') AS worker_id,
       json_extract_string(d0, '$.CREATE_DATE') AS create_date, json_extract_string(d0, '$.FH_ID') AS fh_id,
       json_extract_string(d0, '$.RS_TYPE') AS rs_type,
       json_extract_string(d0, '$.DETAIL_CONTENT') AS detail_content,
       json_extract_string(d0, '$.TYPE') AS type,
       CASE WHEN regexp_full_match(substr(json_extract_string(d0, '$.CREATE_DATE'), 1, 10), '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(substr(json_extract_string(d0, '$.CREATE_DATE'), 1, 10), '%Y-%m-%d') AS DATE) END AS create_day
FROM (SELECT *, json_extract(j, '$.data[0]') AS d0 FROM envelopes
      WHERE lower(j->>'database') = 'qa' AND lower(j->>'table') = 'listing_score')
