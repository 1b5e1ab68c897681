-- All item and branch pairs with the columns for calories, protein, ZIP and contains.
SELECT p.id AS product_id, b.id AS store_id, p.name AS product_name, b.name AS store_name,
       b.address AS store_address, p.calories, p.protein, b.zipcode, p.ingred
FROM catalog_items p JOIN catalog_branches b ON p.store = b.name
