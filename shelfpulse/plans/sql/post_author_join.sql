-- Each post with its author's latest user name (ties to the greatest name).
WITH names AS (
  SELECT id, arg_max(username, (seen_at, username)) AS username
  FROM users GROUP BY id
)
SELECT p.id, p.author_id, p.created_at, n.username
FROM posts p LEFT JOIN names n ON n.id = p.author_id
