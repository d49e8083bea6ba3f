-- Level-3 category rows (label exactly '3') with the weight text read as a plain decimal number.
SELECT category_id,
       CASE WHEN regexp_matches(weight, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
            THEN CAST(regexp_replace(weight, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS weight
FROM category_tree
WHERE hierarchy = '3'
