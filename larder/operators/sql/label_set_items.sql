-- Catalog items with their label text parsed into a sorted, distinct array
-- (quoted items, lower case, '_' and '-' as spaces, trimmed, empties dropped).
SELECT *,
  CASE WHEN len(lbl) = 0 THEN NULL ELSE lbl END AS label_set
FROM (
  SELECT *,
    list_sort(list_distinct(list_filter(list_transform(
      regexp_extract_all(coalesce(labels, ''), '''[^'']*''|"[^"]*"'),
      lambda q: regexp_replace(replace(replace(lower(q[2:-2]), '_', ' '), '-', ' '), '^\s+|\s+$', '', 'g')),
      lambda x: x <> ''))) AS lbl
  FROM catalog_items
)
