-- Listing views of both topics, one row per delivered record: the value itself, or
-- for the shipper topic the JSON string in its envelope's message; must be one JSON object.
SELECT topic, src_partition, src_offset, src_ts,
       json_extract_string(v, '$.phone') AS phone,
       json_extract_string(v, '$.fhId') AS listing_id,
       json_extract_string(v, '$.cityName') AS city_name,
       json_extract_string(v, '$.comName') AS community,
       json_extract_string(v, '$.rentSellType') AS rent_sell_type,
       json_extract_string(v, '$.viewTime') AS view_time,
       TRY_CAST(trim(json_extract_string(v, '$.price')) AS DECIMAL(18,2)) AS price_value,
       CASE WHEN regexp_full_match(json_extract_string(v, '$.actionType'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(v, '$.actionType') AS BIGINT) END AS action
FROM (
  SELECT topic, src_partition, src_offset, src_ts,
         CASE WHEN topic <> 'house-view-beat' THEN value
              WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                   AND json_type(value, '$.message') = 'VARCHAR'
              THEN json_extract_string(value, '$.message') END AS v
  FROM view_log
  QUALIFY row_number() OVER (PARTITION BY topic, src_partition, src_offset ORDER BY src_ts) = 1
) WHERE json_valid(v) AND json_type(v) = 'OBJECT'
