-- Three adjacent failures of a user within ten seconds, in event time.
SELECT user_id, first_offset, first_ts, ts AS last_ts, 'login fail 3 times' AS message
FROM (
  SELECT user_id, ts, state,
         lag(state, 1) OVER w AS s1, lag(state, 2) OVER w AS s2,
         lag(ts, 2) OVER w AS first_ts, lag(src_offset, 2) OVER w AS first_offset
  FROM on_time_logins
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, src_partition, src_offset)
) WHERE state = 'fail' AND s1 = 'fail' AND s2 = 'fail' AND ts - first_ts < INTERVAL 10 SECOND
