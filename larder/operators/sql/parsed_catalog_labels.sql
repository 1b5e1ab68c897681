-- Every catalog item with its label text as a tidy label array.
SELECT id, list_transform([labels], {label_array})[1] AS labels FROM catalog_items
