-- State of every order at the end of each local day with a change, and the days it held.
SELECT * EXCLUDE (op) FROM (
  SELECT order_id, start_day, op,
         CAST(lead(start_day) OVER (PARTITION BY order_id ORDER BY start_day) - INTERVAL 1 DAY AS DATE) AS end_day,
         elem->>'orderNo' AS order_no, elem->>'userId' AS user_id, elem->>'status' AS status,
         elem->>'productMoney' AS product_money, elem->>'totalMoney' AS total_money,
         elem->>'payMethod' AS pay_method, elem->>'isPay' AS is_pay, elem->>'areaId' AS area_id,
         elem->>'tradeSrc' AS trade_src, elem->>'tradeType' AS trade_type,
         elem->>'isRefund' AS is_refund, elem->>'dataFlag' AS data_flag,
         elem->>'createTime' AS create_time, elem->>'payTime' AS pay_time,
         elem->>'modifiedTime' AS modified_time
  FROM (
    SELECT c.elem->>'orderId' AS order_id, c.op, c.elem,
           CAST(CAST(e.src_ts AS TIMESTAMP) + INTERVAL 8 HOUR AS DATE) AS start_day
    FROM order_changes c JOIN envelopes e USING (src_partition, src_offset)
    QUALIFY row_number() OVER (PARTITION BY order_id, start_day
                               ORDER BY src_partition DESC, src_offset DESC, pos DESC) = 1
  )
) WHERE op <> 'DELETE'
