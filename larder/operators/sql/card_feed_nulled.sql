-- The card feed with '' turned into NULL in every column but row_index and store.
SELECT row_index,
  nullif(product_name, '') AS product_name, nullif(ingredients, '') AS ingredients,
  nullif(calories, '') AS calories, nullif(trans_fat, '') AS trans_fat,
  nullif(saturated_fat, '') AS saturated_fat, nullif(total_fat, '') AS total_fat,
  nullif(sodium, '') AS sodium, nullif(cholesterol, '') AS cholesterol,
  nullif(total_carbohydrates, '') AS total_carbohydrates, nullif(dietary_fiber, '') AS dietary_fiber,
  nullif(protein, '') AS protein, nullif(sugars, '') AS sugars, nullif(labels, '') AS labels,
  nullif(serving_size, '') AS serving_size, nullif(servings_per_container, '') AS servings_per_container,
  store
FROM card_feed
