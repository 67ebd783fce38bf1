-- The newest crawl id (greatest by string order).
SELECT max(crawl) AS crawl FROM crawl_index
