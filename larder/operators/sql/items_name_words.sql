-- Items whose lower-cased name contains both 'organic' and 'soup'.
SELECT id, name FROM catalog_items
WHERE contains(lower(name), 'organic') AND contains(lower(name), 'soup')
