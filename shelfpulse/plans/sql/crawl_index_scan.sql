-- URLs and archive locators of the newest crawl.
SELECT url, warc_filename, warc_record_offset, warc_record_length
FROM crawl_index
WHERE crawl = (SELECT max(crawl) FROM crawl_index)
