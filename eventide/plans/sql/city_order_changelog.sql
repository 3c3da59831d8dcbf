-- New city totals after every order change that alters them, replaying the changes one by one.
WITH ch AS (
  SELECT src_partition, src_offset, pos, op, json_extract_string(elem, '$.orderId') AS order_id,
         TRY_CAST(trim(json_extract_string(elem, '$.totalMoney')) AS DECIMAL(18,2)) AS money,
         CASE WHEN regexp_full_match(trim(json_extract_string(elem, '$.areaId')), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(elem, '$.areaId')) AS BIGINT) END AS area_id,
         row_number() OVER (ORDER BY src_partition, src_offset, pos) AS seq
  FROM order_changes
), latest AS (
  -- state of every order after each change number: the order's last change up to it
  SELECT c.seq AS at_seq, o.order_id, o.op, o.money, o.area_id
  FROM ch c JOIN ch o ON o.seq <= c.seq
  QUALIFY row_number() OVER (PARTITION BY c.seq, o.order_id ORDER BY o.seq DESC) = 1
), totals AS (
  SELECT l.at_seq, d.city, d.province, sum(l.money) AS order_money, count(l.money) AS order_count
  FROM latest l JOIN area_dimension d ON l.area_id = d.area_id
  WHERE l.op <> 'DELETE'
  GROUP BY l.at_seq, d.city, d.province
)
SELECT c.src_offset AS change_offset, CAST(c.pos AS INTEGER) AS change_pos, t.city, t.province,
       CAST(t.order_money AS DECIMAL(28,2)) AS order_money, t.order_count
FROM totals t JOIN ch c ON c.seq = t.at_seq
LEFT JOIN totals p ON p.at_seq = t.at_seq - 1 AND p.city = t.city AND p.province = t.province
WHERE p.city IS NULL
   OR p.order_count <> t.order_count
   OR p.order_money IS DISTINCT FROM t.order_money
