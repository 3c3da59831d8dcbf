-- Current row of every order whose last change is not a delete.
SELECT json_extract_string(elem, '$.orderId') AS order_id,
       json_extract_string(elem, '$.orderNo') AS order_no,
       json_extract_string(elem, '$.userId') AS user_id,
       json_extract_string(elem, '$.status') AS status,
       json_extract_string(elem, '$.productMoney') AS product_money,
       json_extract_string(elem, '$.totalMoney') AS total_money,
       json_extract_string(elem, '$.payMethod') AS pay_method,
       json_extract_string(elem, '$.isPay') AS is_pay,
       json_extract_string(elem, '$.areaId') AS area_id,
       json_extract_string(elem, '$.tradeSrc') AS trade_src,
       json_extract_string(elem, '$.tradeType') AS trade_type,
       json_extract_string(elem, '$.isRefund') AS is_refund,
       json_extract_string(elem, '$.dataFlag') AS data_flag,
       json_extract_string(elem, '$.createTime') AS create_time,
       json_extract_string(elem, '$.payTime') AS pay_time,
       json_extract_string(elem, '$.modifiedTime') AS modified_time,
       src_offset AS last_offset
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY json_extract_string(elem, '$.orderId')
                           ORDER BY src_partition DESC, src_offset DESC, pos DESC) = 1
    AND op <> 'DELETE'
