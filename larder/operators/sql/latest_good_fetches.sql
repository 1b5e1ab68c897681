-- The latest successful fetch of every url (status 200 with html), with the
-- number of successful fetches; ties on fetch time go to the larger page id.
SELECT url, page_id, fetched_at, fetches FROM (
  SELECT url, page_id, fetched_at,
         count(*) OVER (PARTITION BY url) AS fetches,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM shop_pages
  WHERE http_status = 200 AND html IS NOT NULL)
WHERE rn = 1
