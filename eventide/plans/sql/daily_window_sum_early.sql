-- Running views and price total per city code and day at the end of each 5-second arrival tick.
WITH v AS (
  SELECT city_name, CAST(src_ts + INTERVAL 8 HOUR AS DATE) AS day,
         CAST(floor(epoch_us(src_ts) / 5000000) AS BIGINT) AS tick, price_value
  FROM parsed_views WHERE city_name IS NOT NULL
), t AS (SELECT DISTINCT city_name, day, tick FROM v)
SELECT t.city_name, t.day, to_timestamp((t.tick + 1) * 5) AS tick_end,
       (SELECT count(*) FROM v WHERE v.city_name = t.city_name AND v.day = t.day AND v.tick <= t.tick) AS views,
       (SELECT sum(price_value) FROM v WHERE v.city_name = t.city_name AND v.day = t.day AND v.tick <= t.tick) AS total_price
FROM t
