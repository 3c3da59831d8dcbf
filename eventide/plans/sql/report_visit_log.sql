-- Report visits from web hits: 20 U+0001 fields, decoded URL is a report page,
-- classified on the URL as received, local time in UTC+8.
WITH recs AS (
  SELECT src_partition, src_offset, value
  FROM access_log
  WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, src_partition, src_offset ORDER BY src_ts) = 1
), web AS (
  SELECT src_partition, src_offset, f[1] AS t, f[4] AS visitor, f[11] AS url
  FROM (SELECT *, string_split(regexp_replace(value, chr(1) || '+$', ''), chr(1)) AS f FROM recs)
  WHERE len(f) = 20
), decoded AS (
  SELECT *,
         CASE WHEN regexp_matches(url, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN NULL
              ELSE url_decode(replace(url, '+', ' ')) END AS durl,
         CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS local_ts
  FROM web
), typed AS (
  SELECT *,
         CASE WHEN contains(url, 'analysis/report/toDetail?id') THEN 'event_tracking'
              WHEN contains(url, 'analysis/funnel/detail?id') THEN 'funnel'
              WHEN contains(url, 'analysis/newreport/detail?id') THEN 'self_service'
              WHEN contains(url, 'analysis/retained/detail?id') THEN 'retention' END AS report_type
  FROM decoded
  WHERE local_ts IS NOT NULL AND durl IS NOT NULL AND regexp_full_match(durl, '.*/analysis/.*id=\d.*')
)
SELECT src_partition, src_offset, visitor,
       replace(split_part(split_part(substr(url, strpos(url, 'id=') + 3), 'id=', 1), '&', 1), '#', '') AS report_id,
       report_type, url,
       timezone('UTC', local_ts - INTERVAL 8 HOUR) AS ts,
       CAST(local_ts AS DATE) AS day
FROM typed
WHERE report_type IS NOT NULL
