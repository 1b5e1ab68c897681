-- Lambda: first letter of each space-separated word upper, the rest lower.
lambda s: CASE WHEN s IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(s, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END
