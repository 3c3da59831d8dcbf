-- Delay of records after their events per topic and local day of arrival.
WITH hits AS (
  SELECT topic, src_partition, src_offset, src_ts, split_part(split_part(value, chr(1), 1), '||', 1) AS t
  FROM (SELECT * FROM access_log UNION ALL SELECT * FROM track_log)
), dated AS (
  SELECT topic, src_partition, src_offset, src_ts,
         epoch_ms(CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
                       WHEN regexp_full_match(t, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y/%m/%d %H:%M:%S')
                  END - INTERVAL 8 HOUR) AS event_ms
  FROM hits
  UNION ALL
  SELECT b.topic, b.src_partition, b.src_offset, b.src_ts, TRY_CAST(e.j->>'es' AS BIGINT)
  FROM binlog b LEFT JOIN envelopes e USING (src_partition, src_offset)
  UNION ALL
  SELECT v.topic, v.src_partition, v.src_offset, v.src_ts,
         CASE WHEN regexp_full_match(p.view_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN epoch_ms(try_strptime(p.view_time, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR) END
  FROM view_log v LEFT JOIN parsed_views p USING (topic, src_partition, src_offset)
  UNION ALL
  SELECT l.topic, l.src_partition, l.src_offset, l.src_ts, epoch_ms(g.ts)
  FROM login_log l LEFT JOIN good_logins g USING (src_partition, src_offset)
), delays AS (
  SELECT DISTINCT topic, src_partition, src_offset, CAST(src_ts + INTERVAL 8 HOUR AS DATE) AS day,
         CAST(floor((epoch_us(src_ts) - event_ms * 1000) / 1000) AS BIGINT) AS delay
  FROM dated
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, day ORDER BY delay NULLS LAST) AS place,
         count(delay) OVER (PARTITION BY topic, day) AS n
  FROM delays
)
SELECT topic, day, count(*) AS records, count(delay) AS dated,
       min(delay) FILTER (100 * place >= 50 * n) AS median_ms,
       min(delay) FILTER (100 * place >= 99 * n) AS p99_ms, max(delay) AS max_ms
FROM ranked GROUP BY ALL
