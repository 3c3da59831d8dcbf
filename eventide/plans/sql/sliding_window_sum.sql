-- Views and price totals per city code over one-hour event-time windows sliding by ten minutes.
WITH v AS (
  SELECT city_name, price_value,
         epoch(try_strptime(view_time, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR) AS s
  FROM parsed_views
  WHERE city_name IS NOT NULL AND regexp_full_match(view_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(view_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), w AS (
  SELECT city_name, price_value, (CAST(floor(s / 600) AS BIGINT) - k) * 600 AS ws
  FROM v, range(0, 6) r(k)
)
SELECT city_name, to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end,
       count(*) AS views, sum(price_value) AS total_price
FROM w GROUP BY city_name, ws
