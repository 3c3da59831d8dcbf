-- Two adjacent failures of a user within five seconds, in event time.
SELECT user_id, first_offset, first_ts, ts AS last_ts
FROM (
  SELECT user_id, ts, state, lag(state) OVER w AS s1, lag(ts) OVER w AS first_ts,
         lag(src_offset) OVER w AS first_offset
  FROM on_time_logins
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, src_partition, src_offset)
) WHERE state = 'fail' AND s1 = 'fail' AND ts - first_ts < INTERVAL 5 SECOND
