-- Access records with their local time normalized and calendar fields added.
WITH recs AS (
  SELECT src_partition, src_offset, split_part(split_part(value, chr(1), 1), '||', 1) AS t
  FROM access_log
  WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset ORDER BY src_ts) = 1
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(t, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(t, '%Y/%m/%d %H:%M:%S') END AS local_ts
  FROM recs
)
SELECT src_partition, src_offset,
       timezone('UTC', local_ts - INTERVAL 8 HOUR) AS ts,
       CAST(local_ts AS DATE) AS day,
       strftime(local_ts, '%Y-%m-%d %H') AS hour_label,
       strftime(local_ts - INTERVAL 1 HOUR, '%Y-%m-%d %H') AS prev_hour_label,
       CAST(dayofweek(local_ts) AS INTEGER) AS weekday,
       CAST(86400 - (hour(local_ts) * 3600 + minute(local_ts) * 60 + second(local_ts)) AS BIGINT) AS seconds_to_midnight,
       CAST(epoch_ms(local_ts - INTERVAL 8 HOUR) AS BIGINT) AS epoch_ms
FROM parsed
