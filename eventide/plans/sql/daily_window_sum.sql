-- Views and total price per city code and local day of arrival time.
SELECT city_name, CAST(src_ts + INTERVAL 8 HOUR AS DATE) AS day,
       count(*) AS views, sum(price_value) AS total_price
FROM parsed_views WHERE city_name IS NOT NULL
GROUP BY ALL
