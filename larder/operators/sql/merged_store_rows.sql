-- Store feeds merged: chain for the nameless feed, capitalized names, cities and
-- states, and ids in feed order (harbor, green, maple), then line order.
SELECT CAST(row_number() OVER (
         ORDER BY CASE feed WHEN 'harbor' THEN 0 WHEN 'green' THEN 1 WHEN 'maple' THEN 2 END, line_no) - 1 AS BIGINT) AS id,
  list_transform([CASE WHEN feed = 'green' THEN 'Green Basket' ELSE name END], {capitalized_words})[1] AS name,
  address,
  list_transform([city], {capitalized_words})[1] AS city,
  list_transform([state], {capitalized_words})[1] AS state,
  zipcode
FROM store_rows
