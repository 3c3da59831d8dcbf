-- Typed history of every order change.
SELECT src_offset AS change_offset, CAST(pos AS INTEGER) AS change_pos, op,
       make_timestamptz(CAST(es AS BIGINT) * 1000) AS es,
       json_extract_string(elem, '$.orderId') AS order_id,
       CASE WHEN regexp_full_match(trim(json_extract_string(elem, '$.status')), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(json_extract_string(elem, '$.status')) AS INTEGER) END AS status,
       TRY_CAST(trim(json_extract_string(elem, '$.totalMoney')) AS DECIMAL(18,2)) AS total_money,
       CASE WHEN regexp_full_match(trim(json_extract_string(elem, '$.areaId')), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(json_extract_string(elem, '$.areaId')) AS BIGINT) END AS area_id,
       CASE WHEN regexp_full_match(json_extract_string(elem, '$.modifiedTime'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN timezone('UTC', try_strptime(json_extract_string(elem, '$.modifiedTime'), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR) END AS modified_time
FROM order_changes
