-- Processing-time sessions per user, split where records are more than ten seconds apart.
WITH g AS (
  SELECT *, CASE WHEN lag(src_ts) OVER w IS NULL OR src_ts - lag(src_ts) OVER w > INTERVAL 10 SECOND
                 THEN 1 ELSE 0 END AS new_session
  FROM good_logins
  WINDOW w AS (PARTITION BY user_id ORDER BY src_ts, src_partition, src_offset)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY src_ts, src_partition, src_offset) AS sid
  FROM g
)
SELECT user_id, min(src_ts) AS session_start, max(src_ts) + INTERVAL 10 SECOND AS session_end,
       count(*) AS attempts, count(*) FILTER (WHERE state = 'fail') AS failures
FROM s GROUP BY user_id, sid
