-- Channel, visitor id and key of every access record that yields a visitor key.
SELECT src_partition, src_offset, src_ts, channel, t,
       CASE channel WHEN 'wap' THEN w[3] WHEN 'pc' THEN w[3]
                    WHEN 'mini' THEN CASE len(a) WHEN 22 THEN a[19] ELSE a[13] END
                    WHEN 'app' THEN CASE len(a) WHEN 22 THEN a[20] ELSE a[21] END END AS visitor_id,
       CASE channel WHEN 'wap' THEN 'WAP_HOMES_' || w[3] WHEN 'pc' THEN 'PC_HOMES_' || w[3]
                    WHEN 'mini' THEN a[5] || '_' || CASE len(a) WHEN 22 THEN a[19] ELSE a[13] END
                    WHEN 'app' THEN a[5] || '_' || a[8] || '_' || CASE len(a) WHEN 22 THEN a[20] ELSE a[21] END
       END AS visitor_key
FROM (
  SELECT *,
    CASE WHEN len(w) = 20 THEN
           CASE WHEN contains(w[11], 'test') OR contains(w[11], 'spider') OR contains(w[11], 'ops.homes.example')
                     OR length(w[3]) <> 36 OR length(w[20]) <> 36 THEN NULL
                WHEN contains(w[11], 'wap') THEN 'wap'
                WHEN contains(w[11], 'bi.homes.example') OR contains(w[11], 'im.homes.example') THEN NULL
                ELSE 'pc' END
         WHEN len(a) < 8 THEN NULL
         WHEN contains(a[5], 'MINI') THEN CASE WHEN len(a) IN (22, 16) THEN 'mini' END
         WHEN contains(a[5], 'APP') THEN CASE WHEN len(a) IN (22, 23) THEN 'app' END
    END AS channel,
    CASE WHEN len(w) = 20 THEN w[1] ELSE a[1] END AS t
  FROM (
    SELECT src_partition, src_offset, src_ts,
           string_split(regexp_replace(value, chr(1) || '+$', ''), chr(1)) AS w,
           string_split(regexp_replace(value, '(\|\|)+$', ''), '||') AS a
    FROM access_log
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, src_partition, src_offset ORDER BY src_ts) = 1
  )
) WHERE channel IS NOT NULL
