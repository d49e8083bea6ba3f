-- Level-3 weight rows under every code (the code itself or on the row's chain), counted and summed.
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
),
w AS (
  SELECT category_id,
         CASE WHEN regexp_matches(weight, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN CAST(regexp_replace(weight, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS weight
  FROM category_tree WHERE hierarchy = '3'
),
r AS (SELECT chain.cur AS category_id, count(*) AS n, sum(w.weight) AS s FROM w JOIN chain ON w.category_id = chain.id GROUP BY 1)
SELECT c.category_id, coalesce(r.n, 0) AS level3_rows, r.s AS level3_weight
FROM (SELECT DISTINCT category_id FROM category_tree) c LEFT JOIN r ON c.category_id = r.category_id
