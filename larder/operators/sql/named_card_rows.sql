-- Card feed rows whose product name is neither NULL nor empty.
SELECT row_index, product_name FROM card_feed WHERE product_name IS NOT NULL AND product_name <> ''
