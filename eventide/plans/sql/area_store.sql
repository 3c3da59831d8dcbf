-- Latest stored area cells overlaid by area changes from the change log.
WITH base AS (
  SELECT row_key AS k, -1 AS src_partition, -1 AS src_offset, -1 AS pos, 'BASE' AS op,
         max_by(value, cell_ts) FILTER (WHERE qualifier = 'id') AS id,
         max_by(value, cell_ts) FILTER (WHERE qualifier = 'name') AS name,
         max_by(value, cell_ts) FILTER (WHERE qualifier = 'pid') AS pid,
         max_by(value, cell_ts) FILTER (WHERE qualifier = 'sname') AS sname,
         max_by(value, cell_ts) FILTER (WHERE qualifier = 'level') AS level,
         max_by(value, cell_ts) FILTER (WHERE qualifier = 'citycode') AS citycode,
         max_by(value, cell_ts) FILTER (WHERE qualifier = 'yzcode') AS yzcode,
         max_by(value, cell_ts) FILTER (WHERE qualifier = 'mername') AS mername,
         max_by(value, cell_ts) FILTER (WHERE qualifier = 'Lng') AS lng,
         max_by(value, cell_ts) FILTER (WHERE qualifier = 'Lat') AS lat,
         max_by(value, cell_ts) FILTER (WHERE qualifier = 'pinyin') AS pinyin
  FROM area_cells WHERE family = 'info' GROUP BY row_key
), changes AS (
  SELECT json_extract_string(elem, '$.id') AS k, src_partition, src_offset, pos, op,
         json_extract_string(elem, '$.id') AS id, json_extract_string(elem, '$.name') AS name,
         json_extract_string(elem, '$.pid') AS pid, json_extract_string(elem, '$.sname') AS sname,
         json_extract_string(elem, '$.level') AS level, json_extract_string(elem, '$.citycode') AS citycode,
         json_extract_string(elem, '$.yzcode') AS yzcode, json_extract_string(elem, '$.mername') AS mername,
         json_extract_string(elem, '$.Lng') AS lng, json_extract_string(elem, '$.Lat') AS lat,
         json_extract_string(elem, '$.pinyin') AS pinyin
  FROM (
    SELECT e.src_partition, e.src_offset, r.pos, upper(e.j->>'type') AS op,
           json_extract(e.j, '$.data[' || r.pos || ']') AS elem
    FROM envelopes e, range(0, CAST(coalesce(json_array_length(e.j, '$.data'), 0) AS BIGINT)) r(pos)
    WHERE lower(e.j->>'database') = 'shop' AND lower(e.j->>'table') = 'area'
      AND coalesce(lower(e.j->>'isDdl'), '') <> 'true'
      AND upper(e.j->>'type') IN ('INSERT', 'UPDATE', 'DELETE')
  ) WHERE json_extract_string(elem, '$.id') IS NOT NULL
)
SELECT id, name, pid, sname, level, citycode, yzcode, mername, lng, lat, pinyin
FROM (SELECT * FROM base UNION ALL SELECT * FROM changes)
QUALIFY row_number() OVER (PARTITION BY k ORDER BY src_partition DESC, src_offset DESC, pos DESC) = 1
    AND op <> 'DELETE'
