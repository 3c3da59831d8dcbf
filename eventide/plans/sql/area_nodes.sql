-- Areas typed by name: integer id and pid, trimmed name.
SELECT CAST(trim(id) AS BIGINT) AS id, CAST(trim(pid) AS BIGINT) AS pid, trim(name) AS name
FROM area_store
WHERE regexp_full_match(trim(id), '[+-]?[0-9]+') AND regexp_full_match(trim(pid), '[+-]?[0-9]+')
  AND name IS NOT NULL
