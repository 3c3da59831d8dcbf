-- Number of records per exact message text.
SELECT value AS message, count(*) AS stored_count
FROM (SELECT src_partition, src_offset, any_value(value) AS value FROM login_log
      GROUP BY src_partition, src_offset)
WHERE value IS NOT NULL
GROUP BY value
