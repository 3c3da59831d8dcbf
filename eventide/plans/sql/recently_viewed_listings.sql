-- The last view of every listing by a phone, newest five per phone.
SELECT phone, CAST(row_number() OVER newest AS INTEGER) AS position, listing_id, src_ts AS last_view_ts
FROM (
  SELECT * FROM parsed_views WHERE phone IS NOT NULL AND listing_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY phone, listing_id
                             ORDER BY src_ts DESC, src_partition DESC, src_offset DESC, topic DESC) = 1
)
WINDOW newest AS (PARTITION BY phone ORDER BY src_ts DESC, src_partition DESC, src_offset DESC, topic DESC)
QUALIFY row_number() OVER newest <= 5
