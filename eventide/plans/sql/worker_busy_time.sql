-- Seconds of each day that on-duty workers' memos cover: every covered second is listed once.
WITH changes AS (
  SELECT e.src_partition, e.src_offset, r.pos, upper(e.j->>'type') AS op,
         json_extract(e.j, '$.data[' || r.pos || ']') AS elem
  FROM envelopes e, range(0, CAST(coalesce(json_array_length(e.j, '$.data'), 0) AS BIGINT)) r(pos)
  WHERE lower(e.j->>'database') = 'crm' AND lower(e.j->>'table') = 'worker_memo'
    AND coalesce(lower(e.j->>'isDdl'), '') <> 'true' AND upper(e.j->>'type') IN ('INSERT', 'UPDATE', 'DELETE')
), memos AS (
  SELECT json_extract_string(elem, '$.id_path') || '-' || json_extract_string(elem, '$.worker_id') AS worker_key,
         json_extract_string(elem, '$.start_time') AS s, json_extract_string(elem, '$.end_time') AS e
  FROM (SELECT * FROM changes WHERE json_extract_string(elem, '$.id') IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY json_extract_string(elem, '$.id')
                                   ORDER BY src_partition DESC, src_offset DESC, pos DESC) = 1)
  WHERE op <> 'DELETE'
), periods AS (
  SELECT row_number() OVER () AS memo, worker_key, CAST(epoch(try_strptime(s, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS lo,
         CAST(epoch(try_strptime(e, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS hi
  FROM memos
  WHERE worker_key IN (SELECT worker_key FROM duty_roster)
    AND regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND regexp_full_match(e, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT worker_key, DATE '1970-01-01' + CAST(t.second // 86400 AS INTEGER) AS day,
       count(DISTINCT memo) AS memos, count(DISTINCT t.second) AS busy_seconds
FROM periods, range(lo, hi) t(second)
GROUP BY ALL
