-- Per level-3 code: weight rows, numeric weights, their total, negative and zero flags.
WITH w AS (
  SELECT category_id,
         CASE WHEN regexp_matches(weight, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              THEN CAST(regexp_replace(weight, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS weight
  FROM category_tree WHERE hierarchy = '3'
)
SELECT category_id, count(*) AS rows, count(weight) AS numeric, sum(weight) AS total_weight,
       coalesce(bool_or(weight < 0), false) AS has_negative,
       coalesce(bool_or(weight = 0), false) AS has_zero
FROM w GROUP BY category_id
