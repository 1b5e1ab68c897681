-- Items labelled both organic and dairy free, with their label arrays.
SELECT id, name, label_set AS labels FROM ({label_set_items})
WHERE list_contains(label_set, 'organic') AND list_contains(label_set, 'dairy free')
