-- Per-request cursors as registered from CSV.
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
latest_bucket AS (
  SELECT request_url, arg_max(start_date, (start_date, end_date, reply_id)) AS start_date,
         arg_max(end_date, (start_date, end_date, reply_id)) AS end_date,
         arg_max(tweet_count, (start_date, end_date, reply_id)) AS tweet_count
  FROM flat GROUP BY request_url
)
SELECT start_date, end_date, request_url, tweet_count FROM latest_bucket
