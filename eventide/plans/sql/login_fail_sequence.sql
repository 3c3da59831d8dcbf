-- A failure directly followed by another failure of the same user within ten seconds.
SELECT user_id, src_offset AS begin_offset, next_offset, ts AS begin_ts, next_ts
FROM (
  SELECT user_id, ts, state, src_offset, lead(state) OVER w AS next_state,
         lead(ts) OVER w AS next_ts, lead(src_offset) OVER w AS next_offset
  FROM on_time_logins
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, src_partition, src_offset)
) WHERE state = 'fail' AND next_state = 'fail' AND next_ts - ts < INTERVAL 10 SECOND
