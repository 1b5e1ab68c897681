-- Items whose ingredients contain 'whole', 'milk' and 'sugar' (commas stripped).
SELECT id, name, ingred FROM catalog_items
WHERE contains(lower(ingred), 'whole') AND contains(lower(ingred), 'milk')
  AND contains(lower(ingred), 'sugar')
