-- Vocabulary labels spelled in distinct article names; labels with 'free'
-- also match in their hyphenated form.
WITH names AS (SELECT DISTINCT name FROM article_rows WHERE name IS NOT NULL),
vocabulary(label) AS (VALUES ('vegan'), ('gluten free'), ('kosher'), ('dairy free'), ('organic'))
SELECT name, label
FROM names, vocabulary
WHERE strpos(lower(name), label) > 0
   OR (strpos(label, 'free') > 0 AND strpos(lower(name), replace(label, ' ', '-')) > 0)
