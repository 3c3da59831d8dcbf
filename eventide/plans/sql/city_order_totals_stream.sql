-- After the whole change log has streamed in, the result equals the batch city totals.
SELECT * FROM city_order_totals
