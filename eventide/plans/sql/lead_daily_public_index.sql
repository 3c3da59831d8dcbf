-- Route shipped listing views: the first clean view of a phone per local day passes,
-- then private or public by owner; public rows get a document id from their position.
WITH recs AS (
  SELECT src_partition, src_offset, src_ts,
         CASE WHEN json_type(j, '$.message') = 'VARCHAR' THEN json_extract_string(j, '$.message') END AS m
  FROM (
    SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv
          FROM view_log WHERE topic = 'house-view-beat'
          QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset ORDER BY src_ts) = 1)
  )
), p AS (
  SELECT *, CAST(src_ts + INTERVAL 8 HOUR AS DATE) AS day,
         json_extract_string(mo, '$.phone') AS phone, json_extract_string(mo, '$.workerId') AS worker_id
  FROM (SELECT *, CASE WHEN json_type(mv) = 'OBJECT' THEN mv END AS mo
        FROM (SELECT *, CASE WHEN json_valid(m) THEN m END AS mv FROM recs))
), r AS (
  SELECT *, CASE WHEN phone IS NULL THEN NULL
                 ELSE row_number() OVER (PARTITION BY phone, day ORDER BY src_ts, src_partition, src_offset) END AS rn
  FROM p
)
SELECT src_partition, src_offset, phone, day,
       CASE WHEN phone IS NULL THEN 'dirty' WHEN rn > 1 THEN 'repeat'
            WHEN regexp_matches(coalesce(worker_id, ''), '\S') THEN 'private' ELSE 'public' END AS route,
       CASE WHEN phone IS NOT NULL AND rn = 1 AND NOT regexp_matches(coalesce(worker_id, ''), '\S')
            THEN 'house-view-beat-' || src_partition || '-' || src_offset END AS doc_id
FROM r
