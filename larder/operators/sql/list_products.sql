-- One product per distinct dietary-list entry, labelled with its lists and the
-- vocabulary labels its text spells (no hyphenated forms).
WITH entries AS (
  SELECT trim(regexp_replace(line, '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
              ' ') AS name,
         replace(lower(label), '-', ' ') AS label
  FROM diet_lists),
kept AS (SELECT * FROM entries WHERE name <> ''),
vocabulary(word) AS (VALUES ('vegan'), ('gluten free'), ('kosher'), ('dairy free'), ('organic')),
evidence AS (
  SELECT name, label FROM kept
  UNION
  SELECT DISTINCT k.name, v.word FROM kept k, vocabulary v WHERE strpos(lower(k.name), v.word) > 0)
SELECT name, list_sort(list(DISTINCT label)) AS labels, 'Harbor Pantry' AS store
FROM evidence GROUP BY name
