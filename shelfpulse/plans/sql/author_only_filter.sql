-- First editions whose query is more than the author's name.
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
),
worded AS (
  SELECT *, list_filter(flatten(list_transform(
           list_filter(regexp_split_to_array(
               regexp_replace(regexp_replace(lower(title_short || ' ' || authors), '\([^)]*\)', ' ', 'g'),
                              '<[^>]*>', ' ', 'g'), '[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'),
                       lambda x: NOT list_contains(['a','an','the','dr','mr','mrs','prof','msgr','rev','rt','sr','jr','phd','lcsw','esq'], x)),
           lambda x: regexp_split_to_array(x, '[^\p{L}\p{N}_]+'))), lambda x: x <> '') AS words
  FROM (SELECT *, split_part(title, ':', 1) AS title_short FROM cleaned WHERE title IS NOT NULL)
),
filtered AS (
  SELECT * FROM worded
  WHERE regexp_replace(authors, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' AND pages IS NOT NULL AND date_published IS NOT NULL
    AND len(list_distinct(words)) >= 3
    AND NOT list_bool_and(list_transform(words, lambda w: len(list_filter(words, lambda v: v = w)) = 2))
),
keyed AS (
  SELECT isbn, title, authors, publisher, pages, date_published, image, binding, run_id, title_short, '(' || array_to_string(list_sort(words), '%20') || ')' AS query
  FROM filtered
),
firsts AS (
  SELECT isbn, title, authors, publisher, pages, date_published, image, binding, run_id, title_short, query FROM (
    SELECT *, row_number() OVER (PARTITION BY query ORDER BY run_id ASC NULLS FIRST, isbn ASC NULLS FIRST,
        title ASC NULLS FIRST, authors ASC NULLS FIRST, publisher ASC NULLS FIRST, pages ASC NULLS FIRST,
        date_published ASC NULLS FIRST, image ASC NULLS FIRST, binding ASC NULLS FIRST) AS rn
    FROM keyed) WHERE rn = 1
),
catalog AS (
  SELECT * FROM firsts
  WHERE list_sort(list_distinct(string_split(substr(query, 2, length(query) - 2), '%20')))
     <> list_sort(list_distinct(string_split(replace(replace(lower(authors), ',', ''), '.', ''), ' ')))
)
SELECT isbn, title, authors, publisher, pages, date_published, image, binding, run_id, title_short, query FROM catalog
