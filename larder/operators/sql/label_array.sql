-- Lambda: label text to a sorted distinct array of normalized quoted items, NULL when empty.
lambda t: CASE WHEN len(list_filter(list_transform(regexp_extract_all(coalesce(t, ''), '''[^'']*''|"[^"]*"'), lambda q: regexp_replace(replace(replace(lower(q[2:-2]), '_', ' '), '-', ' '), '^\s+|\s+$', '', 'g')), lambda x: x <> '')) = 0 THEN NULL ELSE list_sort(list_distinct(list_filter(list_transform(regexp_extract_all(coalesce(t, ''), '''[^'']*''|"[^"]*"'), lambda q: regexp_replace(replace(replace(lower(q[2:-2]), '_', ' '), '-', ' '), '^\s+|\s+$', '', 'g')), lambda x: x <> ''))) END
