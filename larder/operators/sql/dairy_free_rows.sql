-- Article rows with known ingredients that name none of the dairy keywords.
SELECT source, seq, 'dairy free' AS label
FROM article_rows
WHERE ing_info IS NOT NULL
  AND NOT regexp_full_match(ing_info, '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
  AND strpos(lower(ing_info), 'milk') = 0
  AND strpos(lower(ing_info), 'cream') = 0
  AND strpos(lower(ing_info), 'cheese') = 0
  AND strpos(lower(ing_info), 'curd') = 0
  AND strpos(lower(ing_info), 'custard') = 0
  AND strpos(lower(ing_info), 'rennet') = 0
