-- Web hits of one user and session id, with the first and last page.
SELECT user_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hits,
       count(DISTINCT url) AS pages,
       first(url ORDER BY ts, src_partition, src_offset) AS entry_url,
       last(url ORDER BY ts, src_partition, src_offset) AS exit_url
FROM (
  SELECT k.src_partition, k.src_offset, k.visitor_id AS user_id, f[20] AS session_id, f[11] AS url,
         try_strptime(CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN f[1] END,
                      '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS ts
  FROM visitor_keys k JOIN (
    SELECT DISTINCT src_partition, src_offset, string_split(value, chr(1)) AS f FROM access_log
  ) USING (src_partition, src_offset)
  WHERE k.channel IN ('pc', 'wap')
) WHERE ts IS NOT NULL GROUP BY user_id, session_id
