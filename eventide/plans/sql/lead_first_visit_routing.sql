-- Route listing views: dirty JSON or no phone, repeat within 24 hours of the phone's
-- last passed view, else private (non-blank workerId) or public.
WITH RECURSIVE recs AS (
  SELECT src_partition, src_offset, src_ts,
         json_extract_string(j, '$.phone') AS phone, json_extract_string(j, '$.workerId') AS worker_id
  FROM (
    SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv
          FROM view_log WHERE topic = 'house-view'
          QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset ORDER BY src_ts) = 1)
  )
), v AS (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY src_ts, src_partition, src_offset) AS rn
  FROM recs WHERE phone IS NOT NULL
), nxt AS (
  SELECT a.phone, a.rn,
         (SELECT min(b.rn) FROM v b WHERE b.phone = a.phone AND b.src_ts >= a.src_ts + INTERVAL 24 HOUR) AS next_rn
  FROM v a
), chain(phone, rn) AS (
  SELECT phone, rn FROM v WHERE rn = 1
  UNION ALL
  SELECT n.phone, n.next_rn FROM chain c JOIN nxt n ON n.phone = c.phone AND n.rn = c.rn
  WHERE n.next_rn IS NOT NULL
)
SELECT r.src_partition, r.src_offset, r.phone,
       CASE WHEN r.phone IS NULL THEN 'dirty'
            WHEN c.rn IS NULL THEN 'repeat'
            WHEN regexp_matches(coalesce(r.worker_id, ''), '\S') THEN 'private'
            ELSE 'public' END AS route
FROM recs r
LEFT JOIN v ON v.src_partition = r.src_partition AND v.src_offset = r.src_offset
LEFT JOIN chain c ON c.phone = v.phone AND c.rn = v.rn
