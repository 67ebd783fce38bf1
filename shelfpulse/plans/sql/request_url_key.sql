-- The query after the count prefix of each distinct request URL.
SELECT request_url,
       CASE WHEN starts_with(request_url, 'https://api.socialposts.example/2/counts/recent?query=')
            THEN substr(request_url, length('https://api.socialposts.example/2/counts/recent?query=') + 1)
       END AS query
FROM (SELECT DISTINCT request_url FROM count_replies)
