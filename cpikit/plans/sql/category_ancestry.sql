-- Each code's parent chain: root reached, steps taken, path from root down; orphans and cycles flagged.
WITH RECURSIVE parents AS (SELECT category_id AS id, min(parent_id) AS parent FROM category_tree GROUP BY category_id),
chain AS (
  SELECT id, id AS cur, parent, [id] AS path, 0 AS depth FROM parents
  UNION ALL
  SELECT c.id, p.id, p.parent, list_prepend(p.id, c.path), c.depth + 1
  FROM chain c JOIN parents p ON c.parent = p.id
  WHERE NOT list_contains(c.path, p.id)
),
ends AS (SELECT * FROM chain QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth DESC) = 1),
anc AS (
  SELECT e.id AS category_id,
         CASE WHEN e.parent IS NULL THEN 'root'
              WHEN list_contains(e.path, e.parent) THEN 'cycle'
              WHEN e.parent NOT IN (SELECT id FROM parents) THEN 'orphan'
              ELSE 'cycle' END AS status,
         e.cur, e.depth, e.path
  FROM ends e
)
SELECT category_id,
       CASE WHEN status <> 'cycle' THEN cur END AS root_id,
       CASE WHEN status <> 'cycle' THEN CAST(depth AS BIGINT) END AS depth,
       CASE WHEN status <> 'cycle' THEN array_to_string(path, '>') END AS path,
       status
FROM anc
