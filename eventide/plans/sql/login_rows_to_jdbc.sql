-- Typed rows of every good login line.
SELECT src_partition, src_offset, user_id, ip, state, ts FROM good_logins
