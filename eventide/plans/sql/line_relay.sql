-- Every login line once, unchanged, with its source position.
SELECT src_partition, src_offset, any_value(value) AS value
FROM login_log WHERE value IS NOT NULL
GROUP BY src_partition, src_offset
