-- Every catalog item with every branch whose name equals its store exactly.
SELECT p.id AS product_id, p.name AS product_name, p.store AS chain, b.id AS store_id,
       b.address AS store_address, b.zipcode
FROM catalog_items p JOIN catalog_branches b ON p.store = b.name
