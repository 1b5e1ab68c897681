-- Items with at least 5 g protein (NULL and NaN fail).
SELECT id, name, protein FROM catalog_items WHERE protein >= 5 AND NOT isnan(protein)
