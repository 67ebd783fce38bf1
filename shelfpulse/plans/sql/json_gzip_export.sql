-- The ISBN of every product row of the newest crawl, under the key ISBN.
SELECT split_part(url, '/', 6) AS "ISBN"
FROM crawl_index
WHERE crawl = (SELECT max(crawl) FROM crawl_index)
  AND regexp_matches(url, '^https://www\.bookmarket\.example/[^/]+/dp/[01][0-9]{9}/')
