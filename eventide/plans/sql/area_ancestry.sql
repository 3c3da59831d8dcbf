-- Root, depth and id path of every area, following parent links until a missing
-- parent or a repeated id.
WITH RECURSIVE walk(area_id, path, cur, done) AS (
  SELECT id, [id], pid, false FROM area_nodes
  UNION ALL
  SELECT w.area_id,
         CASE WHEN n.id IS NOT NULL AND NOT list_contains(w.path, n.id) THEN list_append(w.path, n.id) ELSE w.path END,
         CASE WHEN n.id IS NOT NULL AND NOT list_contains(w.path, n.id) THEN n.pid ELSE w.cur END,
         NOT (n.id IS NOT NULL AND NOT list_contains(w.path, n.id))
  FROM walk w LEFT JOIN area_nodes n ON n.id = w.cur
  WHERE NOT w.done
)
SELECT area_id, path[len(path)] AS root_id, CAST(len(path) - 1 AS INTEGER) AS depth, path
FROM walk WHERE done
