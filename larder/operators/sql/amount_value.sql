-- Lambda: the feed amount rule (trim, one leading '<' and all commas dropped,
-- plain decimal to double, anything else NULL).
lambda x: CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '^<', ''), ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(replace(regexp_replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '^<', ''), ',', '') AS DOUBLE) END
