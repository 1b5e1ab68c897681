-- Items sold by Green Basket or Maple Market (exact names).
SELECT id, name, store FROM catalog_items WHERE store IN ('Green Basket', 'Maple Market')
