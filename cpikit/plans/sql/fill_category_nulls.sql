-- The category table with every null text field replaced by '-1'.
SELECT coalesce(category_id, '-1') AS category_id, coalesce(hierarchy, '-1') AS hierarchy,
       coalesce(parent_id, '-1') AS parent_id, coalesce(name, '-1') AS name,
       coalesce(weight, '-1') AS weight, updated_at
FROM category_tree
