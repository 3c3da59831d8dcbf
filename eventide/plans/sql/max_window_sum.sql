-- Largest action-type sum of three consecutive views per phone.
SELECT phone, max(s) AS max_sum FROM (
  SELECT phone, row_no,
         sum(action) OVER (PARTITION BY phone ORDER BY row_no ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s
  FROM phone_views
) WHERE row_no >= 3 GROUP BY phone
