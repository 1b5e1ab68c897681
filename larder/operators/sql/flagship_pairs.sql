-- Item and branch pairs of the popular request: organic, at most 300 calories,
-- at least 5 g protein, sugar but no wheat in the ingredients, ZIP near 60615.
WITH p AS ({label_set_items})
SELECT p.id AS product_id, p.name AS product_name, b.id AS store_id, b.name AS store_name,
       b.address AS store_address, p.calories, p.protein, b.zipcode, p.ingred
FROM p JOIN catalog_branches b ON p.store = b.name
WHERE list_contains(p.label_set, 'organic')
  AND p.calories <= 300 AND NOT isnan(p.calories)
  AND p.protein >= 5 AND NOT isnan(p.protein)
  AND contains(lower(p.ingred), 'sugar') AND NOT contains(lower(p.ingred), 'wheat')
  AND starts_with(b.zipcode, '6061')
