-- Tag deltas of worker-memo changes.
SELECT src_partition, src_offset, delta_pos, worker_key, tag, delta FROM memo_deltas
