-- Seven-day totals per request URL from its latest usable reply.
WITH reply_buckets AS (
  SELECT reply_id, request_url, fetched_at, unnest(json_extract(line::JSON -> 'data', '$[*]')) AS b
  FROM (SELECT reply_id, request_url, fetched_at, unnest(regexp_split_to_array(body, '\r?\n')) AS line
        FROM count_replies WHERE status = 200 AND body IS NOT NULL)
  WHERE trim(line) <> '' AND json_valid(line) AND json_type(line::JSON -> 'data') = 'ARRAY'
), flat AS (
  SELECT reply_id, request_url, fetched_at, (b ->> 'start')::TIMESTAMPTZ AS start_date,
         (b ->> 'end')::TIMESTAMPTZ AS end_date, (b ->> 'tweet_count')::BIGINT AS tweet_count
  FROM reply_buckets
),
latest_reply AS (
  SELECT request_url, arg_max(reply_id, (fetched_at, reply_id)) AS reply_id
  FROM (SELECT DISTINCT request_url, fetched_at, reply_id FROM flat) GROUP BY request_url
), totals AS (
  SELECT f.request_url, CAST(sum(f.tweet_count) AS BIGINT) AS total_count
  FROM flat f JOIN latest_reply l USING (request_url, reply_id)
  WHERE f.start_date >= TIMESTAMPTZ '2026-12-05 00:00:00+00' AND f.start_date < TIMESTAMPTZ '2026-12-12 00:00:00+00'
  GROUP BY f.request_url
)
SELECT request_url, total_count FROM totals
