-- Good login records not behind the 2-second watermark at arrival.
SELECT * FROM (
  SELECT *, max(ts) OVER (ORDER BY src_ts, src_partition, src_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 SECOND AS wm
  FROM good_logins
) WHERE wm IS NULL OR ts > wm
