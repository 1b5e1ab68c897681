-- Items with calories at most 300 and sodium at most 500 (NULL and NaN fail).
SELECT id, name, calories, sodium FROM catalog_items
WHERE calories <= 300 AND NOT isnan(calories) AND sodium <= 500 AND NOT isnan(sodium)
