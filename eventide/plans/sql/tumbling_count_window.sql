-- Sum of action types of each disjoint pair of consecutive views of a phone.
SELECT phone, row_no, action + lag(action) OVER (PARTITION BY phone ORDER BY row_no) AS window_sum
FROM phone_views QUALIFY row_no % 2 = 0
