-- Parsed login records, one row per delivered record: at least 4 comma fields,
-- integer user id (field 0) and integer epoch milliseconds (field 3).
SELECT src_partition, src_offset, src_ts, user_id, f[2] AS ip, f[3] AS state,
       make_timestamptz(ms * 1000) AS ts
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS ms
  FROM (
    SELECT src_partition, src_offset, src_ts, string_split(regexp_replace(value, ',+$', ''), ',') AS f
    FROM login_log
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, src_partition, src_offset ORDER BY src_ts) = 1
  ) WHERE len(f) >= 4
) WHERE user_id IS NOT NULL AND ms IS NOT NULL
