-- Every element of data of order insert/update/delete envelopes that names an order.
SELECT * FROM (
  SELECT e.src_partition, e.src_offset, r.pos, upper(e.j->>'type') AS op, e.j->>'es' AS es,
         json_extract(e.j, '$.data[' || r.pos || ']') AS elem
  FROM envelopes e, range(0, CAST(coalesce(json_array_length(e.j, '$.data'), 0) AS BIGINT)) r(pos)
  WHERE lower(e.j->>'database') = 'shop' AND lower(e.j->>'table') = 'trade_orders'
    AND coalesce(lower(e.j->>'isDdl'), '') <> 'true'
    AND upper(e.j->>'type') IN ('INSERT', 'UPDATE', 'DELETE')
) WHERE json_extract_string(elem, '$.orderId') IS NOT NULL
