-- Integer mean (toward zero) of each disjoint pair of action types of a phone.
SELECT phone, row_no,
       CAST(trunc((action + lag(action) OVER (PARTITION BY phone ORDER BY row_no)) / 2) AS BIGINT) AS mean
FROM phone_views QUALIFY row_no % 2 = 0
