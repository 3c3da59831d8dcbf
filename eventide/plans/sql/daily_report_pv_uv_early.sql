-- Cumulative page views and unique visitors per report and day at the end of
-- every 100-second arrival tick in which the group received a beacon.
WITH b AS (
  SELECT report_type, day, report_id, visitor,
         CAST(floor(epoch_us(src_ts) / 100000000) AS BIGINT) AS tick
  FROM report_beacons
), ticks AS (
  SELECT DISTINCT report_type, day, report_id, tick FROM b
)
SELECT t.report_type, t.day, t.report_id,
       to_timestamp((t.tick + 1) * 100) AS tick_end,
       (SELECT count(*) FROM b WHERE b.report_type = t.report_type AND b.day = t.day
          AND b.report_id = t.report_id AND b.tick <= t.tick) AS pv,
       (SELECT count(DISTINCT visitor) FROM b WHERE b.report_type = t.report_type AND b.day = t.day
          AND b.report_id = t.report_id AND b.tick <= t.tick) AS uv
FROM ticks t
