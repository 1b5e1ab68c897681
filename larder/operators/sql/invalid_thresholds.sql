-- Non-blank request thresholds that are not plain decimal numbers.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
kv AS (
  SELECT request_id, 'calories' AS field, calories AS value FROM r
  UNION ALL SELECT request_id, 'trans_fat', trans_fat FROM r
  UNION ALL SELECT request_id, 'tot_fat', tot_fat FROM r
  UNION ALL SELECT request_id, 'sodium', sodium FROM r
  UNION ALL SELECT request_id, 'tot_carhy', tot_carhy FROM r
  UNION ALL SELECT request_id, 'protein', protein FROM r
  UNION ALL SELECT request_id, 'sugars', sugars FROM r
)
SELECT request_id, field, value FROM kv
WHERE regexp_replace(value, '^\s+|\s+$', '', 'g') <> ''
  AND NOT regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
