-- Every second view of a phone: sum of the action types of its last five views.
SELECT phone, row_no,
       sum(action) OVER (PARTITION BY phone ORDER BY row_no ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS window_sum
FROM phone_views QUALIFY row_no % 2 = 0
