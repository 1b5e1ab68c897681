-- Merged shard rows in catalog columns, mapped by name.
SELECT id,
  nullif(name, '') AS name, nullif(ingred, '') AS ingred,
  list_transform([calories], {amount_value})[1] AS calories,
  list_transform([trans_fat], {amount_value})[1] AS trans_fat,
  list_transform([satu_fat], {amount_value})[1] AS satu_fat,
  list_transform([tot_fat], {amount_value})[1] AS tot_fat,
  list_transform([sodium], {amount_value})[1] AS sodium,
  list_transform([cholestreol], {amount_value})[1] AS cholesterol,
  list_transform([tot_carhy], {amount_value})[1] AS tot_carhy,
  list_transform([diet_fiber], {amount_value})[1] AS diet_fiber,
  list_transform([protein], {amount_value})[1] AS protein,
  list_transform([sugar], {amount_value})[1] AS sugars,
  list_transform([labels], {label_array})[1] AS labels,
  nullif(serv_size, '') AS serv_size,
  list_transform([tot_serv], {amount_value})[1] AS tot_serv,
  list_transform([store], {capitalized_words})[1] AS store
FROM ({first_shard_rows})
