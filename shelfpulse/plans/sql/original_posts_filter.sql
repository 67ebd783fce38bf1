-- English posts that are neither retweets nor replies.
SELECT id, text, created_at, author_id, lang, is_retweet, is_reply, received_at
FROM posts
WHERE lang = 'en' AND NOT is_retweet AND NOT is_reply
