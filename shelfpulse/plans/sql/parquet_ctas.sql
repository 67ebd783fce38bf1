-- The product-page table holds the newest crawl's product rows.
SELECT url, warc_filename, warc_record_offset, warc_record_length
FROM crawl_index
WHERE crawl = (SELECT max(crawl) FROM crawl_index)
  AND regexp_matches(url, '^https://www\.bookmarket\.example/[^/]+/dp/[01][0-9]{9}/')
