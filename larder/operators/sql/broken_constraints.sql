-- Catalog rows breaking NOT NULL, the primary key or the chain reference.
SELECT DISTINCT * FROM (
  SELECT 'product' AS table_name, id, 'not_null_name' AS rule FROM catalog_items WHERE name IS NULL
  UNION ALL SELECT 'product', id, 'not_null_store' FROM catalog_items WHERE store IS NULL
  UNION ALL SELECT 'product', id, 'primary_key' FROM catalog_items GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'product', id, 'foreign_key' FROM catalog_items p
    WHERE store IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_branches b WHERE b.name = p.store)
  UNION ALL SELECT 'store', id, 'not_null_name' FROM catalog_branches WHERE name IS NULL
  UNION ALL SELECT 'store', id, 'not_null_address' FROM catalog_branches WHERE address IS NULL
  UNION ALL SELECT 'store', id, 'primary_key' FROM catalog_branches GROUP BY id HAVING count(*) > 1
)
