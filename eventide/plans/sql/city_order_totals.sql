-- Order money and count per city name pair from the current order store.
WITH orders AS (
  SELECT TRY_CAST(trim(total_money) AS DECIMAL(18,2)) AS money,
         CASE WHEN regexp_full_match(trim(area_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(area_id) AS BIGINT) END AS area_id
  FROM order_store_from_binlog
)
SELECT d.city, d.province, sum(o.money) AS order_money, count(o.money) AS order_count
FROM orders o JOIN area_dimension d ON o.area_id = d.area_id
GROUP BY d.city, d.province
