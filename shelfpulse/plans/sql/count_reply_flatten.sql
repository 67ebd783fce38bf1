-- One row per time bucket of every status-200 count reply.
WITH lines AS (
  SELECT reply_id, request_url, unnest(regexp_split_to_array(body, '\r?\n')) AS line
  FROM count_replies
  WHERE status = 200 AND body IS NOT NULL
), data AS (
  SELECT reply_id, request_url, line::JSON -> 'data' AS d
  FROM lines
  WHERE trim(line) <> '' AND json_valid(line) AND json_type(line::JSON -> 'data') = 'ARRAY'
), buckets AS (
  SELECT reply_id, request_url, unnest(json_extract(d, '$[*]')) AS b FROM data
)
SELECT reply_id, request_url,
       (b ->> 'start')::TIMESTAMPTZ AS start_date,
       (b ->> 'end')::TIMESTAMPTZ AS end_date,
       (b ->> 'tweet_count')::BIGINT AS tweet_count
FROM buckets
