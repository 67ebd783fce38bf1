-- The sixth '/'-separated field of each product URL of the newest crawl.
SELECT url, split_part(url, '/', 6) AS isbn
FROM crawl_index
WHERE crawl = (SELECT max(crawl) FROM crawl_index)
  AND regexp_matches(url, '^https://www\.bookmarket\.example/[^/]+/dp/[01][0-9]{9}/')
