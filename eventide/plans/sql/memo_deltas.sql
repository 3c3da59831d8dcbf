-- +1/-1 per activity tag of worker-memo changes, with their order inside the record.
WITH m AS (
  SELECT src_partition, src_offset, src_ts, j->>'type' AS op,
         json_extract(j, '$.data[0]') AS d0, json_extract(j, '$.old[0]') AS o0
  FROM envelopes WHERE j->>'database' = 'crm' AND j->>'table' = 'worker_memo'
), f AS (
  SELECT *,
         coalesce(json_extract_string(d0, '$.other2'), '') AS other2,
         coalesce(json_extract_string(o0, '$.other2'), '') AS old_other2,
         coalesce(json_extract_string(d0, '$.start_time'), '') AS st,
         coalesce(json_extract_string(d0, '$.end_time'), '') AS et,
         coalesce(json_type(o0) = 'OBJECT' AND list_contains(json_keys(o0), 'start_time'), false) AS old_has_start,
         coalesce(json_extract_string(d0, '$.id_path'), '') || '-' || coalesce(json_extract_string(d0, '$.worker_id'), '') AS worker_key
  FROM m
), t AS (
  SELECT *,
         list_filter(CASE WHEN other2 = '' THEN [''] WHEN regexp_replace(other2, ',+$', '') = '' THEN []::VARCHAR[]
                          ELSE string_split(regexp_replace(other2, ',+$', ''), ',') END, lambda x: x <> '1') AS tags,
         list_filter(CASE WHEN old_other2 = '' THEN [''] WHEN regexp_replace(old_other2, ',+$', '') = '' THEN []::VARCHAR[]
                          ELSE string_split(regexp_replace(old_other2, ',+$', ''), ',') END, lambda x: x <> '1') AS old_tags,
         st <> '' AND et = '' AS is_open
  FROM f
), d AS (
  SELECT *,
    CASE WHEN is_open AND coalesce(op, '') = 'INSERT' THEN list_transform(tags, lambda x: {'tag': x, 'delta': 1})
         WHEN is_open AND coalesce(op, '') = 'UPDATE' AND NOT old_has_start AND old_other2 <> ''
           THEN list_concat(list_transform(tags, lambda x: {'tag': CASE WHEN x IN ('13', '17', '21') THEN x ELSE other2 END, 'delta': 1}),
                            list_transform(old_tags, lambda x: {'tag': x, 'delta': -1}))
         WHEN is_open AND coalesce(op, '') = 'UPDATE' AND old_has_start THEN list_transform(tags, lambda x: {'tag': x, 'delta': 1})
         WHEN NOT is_open AND contains(et, '20') THEN list_transform(tags, lambda x: {'tag': x, 'delta': -1})
         ELSE [] END AS deltas
  FROM t
)
SELECT src_partition, src_offset, src_ts, CAST(r.i AS INTEGER) AS delta_pos, worker_key,
       deltas[r.i + 1].tag AS tag, CAST(deltas[r.i + 1].delta AS INTEGER) AS delta
FROM d, range(0, CAST(len(deltas) AS BIGINT)) r(i)
