-- Views with a phone and an integer action type, numbered per phone in arrival order,
-- with the running sum of action types.
SELECT *, sum(action) OVER (PARTITION BY phone ORDER BY src_ts, src_partition, src_offset) AS running_sum
FROM (
  SELECT phone, src_partition, src_offset, src_ts, action,
         row_number() OVER (PARTITION BY phone ORDER BY src_ts, src_partition, src_offset) AS row_no
  FROM parsed_views WHERE phone IS NOT NULL AND action IS NOT NULL
)
