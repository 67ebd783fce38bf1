-- Outcome and bucket count of every count reply.
WITH lines AS (
  SELECT reply_id, line
  FROM (SELECT reply_id, unnest(regexp_split_to_array(body, '\r?\n')) AS line
        FROM count_replies WHERE body IS NOT NULL)
  WHERE trim(line) <> ''
), per_reply AS (
  SELECT reply_id,
         count(*) AS n_lines,
         bool_or(NOT json_valid(line)) AS any_bad,
         bool_or(coalesce(json_valid(line) AND json_type(line::JSON -> 'data') = 'ARRAY', false)) AS any_data,
         sum(CASE WHEN coalesce(json_valid(line) AND json_type(line::JSON -> 'data') = 'ARRAY', false)
                  THEN json_array_length(line::JSON -> 'data') ELSE 0 END) AS n
  FROM lines GROUP BY reply_id
), classified AS (
  SELECT c.reply_id, c.request_url, c.status,
         CASE WHEN c.status <> 200 THEN 'http_error'
              WHEN c.body IS NULL OR coalesce(p.n_lines, 0) = 0 THEN 'empty'
              WHEN p.any_bad THEN 'bad_json'
              WHEN NOT p.any_data THEN 'no_data'
              ELSE 'ok' END AS outcome,
         coalesce(p.n, 0) AS n
  FROM count_replies c LEFT JOIN per_reply p USING (reply_id)
)
SELECT reply_id, request_url, status, outcome,
       CAST(CASE WHEN outcome = 'ok' THEN n ELSE 0 END AS BIGINT) AS n_buckets
FROM classified
