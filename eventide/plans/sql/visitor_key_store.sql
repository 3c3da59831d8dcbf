-- One row per visitor key: channel and id of its last record, and its hit count.
SELECT visitor_key,
       arg_max(channel, (src_ts, src_partition, src_offset)) AS channel,
       arg_max(visitor_id, (src_ts, src_partition, src_offset)) AS visitor_id,
       count(*) AS hits
FROM visitor_keys
GROUP BY visitor_key
