-- Vegan soups of Green Basket or Maple Market with at most 45 g carbohydrate
-- and 20 g sugars and no milk in the known ingredients.
WITH p AS ({label_set_items})
SELECT p.id AS product_id, b.id AS store_id, p.name AS product_name, b.name AS store_name,
       b.address AS store_address, p.tot_carhy, p.sugars, p.ingred
FROM p JOIN catalog_branches b ON p.store = b.name
WHERE contains(lower(p.name), 'soup') AND p.store IN ('Green Basket', 'Maple Market')
  AND p.tot_carhy <= 45 AND NOT isnan(p.tot_carhy) AND p.sugars <= 20 AND NOT isnan(p.sugars)
  AND list_contains(p.label_set, 'vegan')
  AND p.ingred IS NOT NULL AND NOT contains(lower(p.ingred), 'milk')
