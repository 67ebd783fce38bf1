-- Distinct stored metadata rows.
WITH d AS (SELECT DISTINCT * FROM book_meta)
SELECT isbn, title, authors, publisher, pages, date_published, image, binding, run_id FROM d
