-- Per user and 4-second event-time window: count and time range of records whose
-- window had not closed (3-second watermark) when they arrived.
WITH marked AS (
  SELECT *, max(ts) OVER (ORDER BY src_ts, src_partition, src_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 3 SECOND AS wm,
         CAST(floor(epoch_ms(ts) / 4000) AS BIGINT) AS k
  FROM good_logins
)
SELECT user_id, make_timestamptz(k * 4000000) AS window_start, make_timestamptz((k + 1) * 4000000) AS window_end,
       count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
FROM marked
WHERE wm IS NULL OR make_timestamptz((k + 1) * 4000000) - INTERVAL 1 MILLISECOND > wm
GROUP BY user_id, k
