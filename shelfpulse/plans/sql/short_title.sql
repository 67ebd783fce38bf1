-- Stored titles cut at their first colon.
WITH t AS (SELECT * FROM book_meta WHERE title IS NOT NULL)
SELECT isbn, run_id, title, split_part(title, ':', 1) AS title_short FROM t
