-- The card feed in catalog columns: blanks to NULL, amounts parsed, label
-- arrays, chain names capitalized per word.
SELECT row_index,
  nullif(product_name, '') AS name, nullif(ingredients, '') AS ingred,
  list_transform([calories], {amount_value})[1] AS calories,
  list_transform([trans_fat], {amount_value})[1] AS trans_fat,
  list_transform([saturated_fat], {amount_value})[1] AS satu_fat,
  list_transform([total_fat], {amount_value})[1] AS tot_fat,
  list_transform([sodium], {amount_value})[1] AS sodium,
  list_transform([cholesterol], {amount_value})[1] AS cholesterol,
  list_transform([total_carbohydrates], {amount_value})[1] AS tot_carhy,
  list_transform([dietary_fiber], {amount_value})[1] AS diet_fiber,
  list_transform([protein], {amount_value})[1] AS protein,
  list_transform([sugars], {amount_value})[1] AS sugars,
  list_transform([labels], {label_array})[1] AS labels,
  nullif(serving_size, '') AS serv_size,
  list_transform([servings_per_container], {amount_value})[1] AS tot_serv,
  list_transform([store], {capitalized_words})[1] AS store
FROM card_feed
