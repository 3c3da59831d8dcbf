-- Median price of each community's listings per week, and its ratio to the week before.
WITH last_views AS (
  SELECT community, rent_sell_type, listing_id, price_value,
         CAST(date_trunc('week', src_ts + INTERVAL 8 HOUR) AS DATE) AS week_start
  FROM parsed_views
  WHERE community IS NOT NULL AND rent_sell_type IS NOT NULL AND listing_id IS NOT NULL AND price_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY community, rent_sell_type, week_start, listing_id
                             ORDER BY src_ts DESC, src_partition DESC, src_offset DESC, topic DESC) = 1
), weekly AS (
  SELECT community, rent_sell_type, week_start, count(*) AS listings,
         median(CAST(price_value AS DOUBLE)) AS median_price
  FROM last_views GROUP BY ALL
)
SELECT w.*, w.median_price / nullif(b.median_price, 0) AS ratio
FROM weekly w LEFT JOIN weekly b
  ON b.community = w.community AND b.rent_sell_type = w.rent_sell_type AND b.week_start = w.week_start - 7
