-- The 100 smallest distinct page urls in binary order.
SELECT url FROM (SELECT DISTINCT url FROM shop_pages) ORDER BY url LIMIT 100
