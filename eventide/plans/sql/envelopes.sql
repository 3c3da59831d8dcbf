-- Change-log records that are JSON objects, one row per delivered record.
SELECT src_partition, src_offset, src_ts, j
FROM (
  SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv
        FROM binlog
        QUALIFY row_number() OVER (PARTITION BY topic, src_partition, src_offset ORDER BY src_ts) = 1)
) WHERE j IS NOT NULL
