-- Rows whose authors is a list, rendered as one string.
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
meta_union AS (
  SELECT isbn, title, authors, publisher, pages, date_published, image, binding, run_id, CAST(NULL AS BIGINT) AS reply_id FROM book_meta
  UNION ALL
  SELECT isbn, title, authors, publisher, pages, date_published, image, binding, run_id, reply_id FROM meta_flat
),
cleaned AS (
  SELECT isbn, title, authors, publisher, pages, date_published, image, binding, run_id
  FROM (SELECT * REPLACE (regexp_replace(array_to_string(list_filter(authors, lambda x: x IS NOT NULL), ' '),
                                         '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS authors)
        FROM meta_union WHERE authors IS NOT NULL)
  WHERE authors <> ''
)
SELECT isbn, title, authors, publisher, pages, date_published, image, binding, run_id FROM cleaned
