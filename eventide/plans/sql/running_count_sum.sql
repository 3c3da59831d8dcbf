-- Running view count and action-type sum per phone after each view.
SELECT src_partition, src_offset, phone, row_no AS running_count, running_sum FROM phone_views
