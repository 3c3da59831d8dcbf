-- Changes that contradict the change before of the same row.
WITH changes AS (
  SELECT e.src_partition, e.src_offset, CAST(r.pos AS INTEGER) AS change_pos, lower(e.j->>'database') AS database,
         lower(e.j->>'table') AS "table", lower(e.j->>'type') AS op,
         CAST(json_extract(e.j, '$.data[' || r.pos || ']') AS MAP(VARCHAR, VARCHAR)) AS data,
         CAST(json_extract(e.j, '$.old[' || r.pos || ']') AS MAP(VARCHAR, VARCHAR)) AS old,
         CAST(json_extract(e.j, '$.pkNames') AS VARCHAR[]) AS names
  FROM envelopes e, range(0, CAST(coalesce(json_array_length(e.j, '$.data'), 0) AS BIGINT)) r(pos)
  WHERE coalesce(lower(e.j->>'isDdl'), '') <> 'true' AND lower(e.j->>'type') IN ('insert', 'update', 'delete')
), keyed AS (
  SELECT *, list_transform(names, lambda k: data[k]) AS row_id FROM changes
), seen AS (
  SELECT *, lag(op) OVER w AS op_before, lag(data) OVER w AS data_before
  FROM keyed WHERE len(row_id) > 0 AND len(list_filter(row_id, lambda v: v IS NULL)) = 0
  WINDOW w AS (PARTITION BY database, "table", row_id ORDER BY src_partition, src_offset, change_pos)
), compared AS (
  SELECT *, CASE WHEN op = 'update' AND op_before <> 'delete'
                 THEN list_sort(list_filter(map_keys(old), lambda k: old[k] IS DISTINCT FROM data_before[k])) END AS differing
  FROM seen
)
SELECT * FROM (
  SELECT src_partition, src_offset, change_pos, database, "table", op, row_id,
         CASE WHEN op = 'insert' AND op_before <> 'delete' THEN 'row_exists'
              WHEN op <> 'insert' AND op_before = 'delete' THEN 'row_deleted'
              WHEN len(differing) > 0 THEN 'old_differs' END AS problem,
         coalesce(differing, []) AS fields
  FROM compared
) WHERE problem IS NOT NULL
