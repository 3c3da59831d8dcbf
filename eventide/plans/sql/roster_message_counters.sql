-- Running message counts per key, added up per on-duty key and local day.
WITH counted AS (
  SELECT *, row_number() OVER (PARTITION BY worker_key ORDER BY src_partition, src_offset) AS running_count
  FROM (SELECT src_partition, src_offset, src_ts,
               coalesce(json_extract_string(j, '$.data[0].id_path'), '') || '-'
               || coalesce(json_extract_string(j, '$.data[0].worker_id'), '') AS worker_key
        FROM envelopes WHERE j->>'database' = 'crm' AND j->>'table' = 'worker_memo')
)
SELECT worker_key, CAST(src_ts AT TIME ZONE 'UTC' + INTERVAL 8 HOUR AS DATE) AS day,
       CAST(sum(running_count) AS BIGINT) AS value
FROM counted WHERE worker_key IN (SELECT worker_key FROM duty_roster)
GROUP BY ALL
