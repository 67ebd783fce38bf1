-- Count request URLs split into one request per book.
WITH urls AS (SELECT DISTINCT request_url AS pack_url FROM count_replies)
SELECT DISTINCT pack_url, CASE WHEN strpos(pack_url, '=') > 0 THEN split_part(pack_url, '=', 1) || '=' || m ELSE pack_url END AS request_url FROM (SELECT pack_url, unnest(CASE WHEN strpos(pack_url, '=') > 0 THEN string_split(substr(pack_url, strpos(pack_url, '=') + 1), '%20OR%20') ELSE [NULL] END) AS m FROM urls)
