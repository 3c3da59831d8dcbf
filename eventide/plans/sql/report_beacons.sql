-- Usable report beacons, one row per delivered record: whole line percent-decoded,
-- at least 3 U+0001 fields, url and visitor from field 2, a report type, a local time.
SELECT src_partition, src_offset, src_ts, url, visitor, report_type, report_id, local_ts,
       timezone('UTC', local_ts - INTERVAL 8 HOUR) AS ts, CAST(local_ts AS DATE) AS day
FROM (
  SELECT *,
         CASE WHEN contains(url, 'analysis/report/toDetail?id') THEN 'event_tracking'
              WHEN contains(url, 'analysis/funnel/detail?id') THEN 'funnel'
              WHEN contains(url, 'analysis/newreport/detail?id') THEN 'self_service'
              WHEN contains(url, 'analysis/retained/detail?id') THEN 'retention' END AS report_type,
         replace(split_part(split_part(substr(url, strpos(url, 'id=') + 3), 'id=', 1), '&', 1), '#', '') AS report_id,
         CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS local_ts
  FROM (
    SELECT src_partition, src_offset, src_ts, f[1] AS t,
           CASE WHEN strpos(f[3], '&loc=') > 0
                THEN split_part(substr(f[3], strpos(f[3], '&loc=') + 5), '&loc=', 1) END AS url,
           CASE WHEN strpos(f[3], '&wid=') > 0
                THEN split_part(substr(f[3], strpos(f[3], '&wid=') + 5), '&mac=', 1) END AS visitor
    FROM (
      SELECT *, string_split(regexp_replace(dv, chr(1) || '+$', ''), chr(1)) AS f
      FROM (
        SELECT src_partition, src_offset, src_ts,
               CASE WHEN regexp_matches(value, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN NULL
                    ELSE url_decode(replace(value, '+', ' ')) END AS dv
        FROM track_log
        WHERE value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY topic, src_partition, src_offset ORDER BY src_ts) = 1
      ) WHERE dv IS NOT NULL
    ) WHERE len(f) >= 3
  ) WHERE url IS NOT NULL AND visitor IS NOT NULL
) WHERE report_type IS NOT NULL AND local_ts IS NOT NULL
