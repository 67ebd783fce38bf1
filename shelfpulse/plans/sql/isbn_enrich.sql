-- Current-run metadata of the ISBNs mined from the newest crawl.
WITH meta_flat AS (
  SELECT b ->> 'isbn' AS isbn, b ->> 'title' AS title,
         CASE WHEN json_type(b -> 'authors') = 'ARRAY' THEN CAST(b -> 'authors' AS VARCHAR[]) END AS authors,
         b ->> 'publisher' AS publisher,
         CASE WHEN json_type(b -> 'pages') IN ('BIGINT', 'UBIGINT') THEN CAST(b ->> 'pages' AS INTEGER) END AS pages,
         b ->> 'date_published' AS date_published, b ->> 'image' AS image, b ->> 'binding' AS binding,
         run_id, reply_id
  FROM (SELECT run_id, reply_id, unnest(json_extract(body::JSON, '$.data[*]')) AS b
        FROM meta_replies
        WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
          AND json_type(body::JSON -> 'data') = 'ARRAY')
),
mined AS (
  SELECT DISTINCT split_part(url, '/', 6) AS isbn
  FROM crawl_index
  WHERE crawl = (SELECT max(crawl) FROM crawl_index)
    AND regexp_matches(url, '^https://www\.bookmarket\.example/[^/]+/dp/[01][0-9]{9}/')
)
SELECT isbn, title, authors, publisher, pages, date_published, image, binding, run_id, reply_id FROM meta_flat WHERE isbn IN (SELECT isbn FROM mined)
