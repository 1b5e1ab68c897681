-- Fetches no extraction can use, with the first reason that applies.
SELECT page_id, url, reason FROM (
  SELECT page_id, url,
         CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'status'
              WHEN html IS NULL OR regexp_full_match(html, '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'empty'
              WHEN strpos(lower(html), '</html>') = 0 THEN 'truncated'
         END AS reason
  FROM shop_pages)
WHERE reason IS NOT NULL
