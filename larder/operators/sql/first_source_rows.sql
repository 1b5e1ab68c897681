-- One article row per exact name: article before post before list, then smallest seq.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY name
    ORDER BY CASE source WHEN 'article' THEN 0 WHEN 'post' THEN 1 WHEN 'list' THEN 2 END, seq) AS rn
  FROM article_rows)
WHERE rn = 1
