-- Items with known ingredients naming neither 'wheat' nor 'peanuts'.
SELECT id, name, ingred FROM catalog_items
WHERE ingred IS NOT NULL AND NOT contains(lower(ingred), 'wheat')
  AND NOT contains(lower(ingred), 'peanuts')
