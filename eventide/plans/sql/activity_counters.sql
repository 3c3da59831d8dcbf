-- Daily floored counters of on-duty workers, replaying every delta with the store's rule.
WITH RECURSIVE feeds AS (
  SELECT 'all' AS counter, * FROM memo_deltas WHERE worker_key IN (SELECT worker_key FROM duty_roster)
  UNION ALL
  SELECT CASE tag WHEN '13' THEN 'bt' WHEN '17' THEN 'st' ELSE 'mf' END, *
  FROM memo_deltas WHERE tag IN ('13', '17', '21') AND worker_key IN (SELECT worker_key FROM duty_roster)
), s AS (
  SELECT counter, worker_key, CAST(src_ts + INTERVAL 8 HOUR AS DATE) AS day, delta,
         row_number() OVER (PARTITION BY counter, worker_key, CAST(src_ts + INTERVAL 8 HOUR AS DATE)
                            ORDER BY src_partition, src_offset, delta_pos) AS rn
  FROM feeds
), rec(counter, worker_key, day, rn, v) AS (
  SELECT DISTINCT counter, worker_key, day, 0, 0 FROM s
  UNION ALL
  SELECT r.counter, r.worker_key, r.day, r.rn + 1,
         CASE WHEN r.v = 0 THEN greatest(x.delta, 0)
              WHEN r.v + x.delta <= 0 THEN 0 ELSE r.v + x.delta END
  FROM rec r JOIN s x ON x.counter = r.counter AND x.worker_key = r.worker_key AND x.day = r.day
                     AND x.rn = r.rn + 1
)
SELECT counter, worker_key, day, CAST(arg_max(v, rn) AS BIGINT) AS value
FROM rec GROUP BY counter, worker_key, day HAVING arg_max(v, rn) > 0
