-- Outcome and book counts of every metadata reply.
WITH classified AS (
  SELECT reply_id, status, request_body,
         CASE WHEN status <> 200 THEN 'http_error'
              WHEN body IS NULL OR NOT coalesce(json_valid(body), false)
                   OR json_type(body::JSON) <> 'OBJECT' THEN 'bad_json'
              WHEN coalesce(json_type(body::JSON -> 'data'), '') <> 'ARRAY' THEN 'no_data'
              ELSE 'ok' END AS outcome,
         body
  FROM meta_replies
)
SELECT reply_id, status, outcome, CAST(CASE WHEN regexp_extract(request_body, 'isbns=(.*)$', 1) = '' THEN 0 ELSE len(string_split(regexp_extract(request_body, 'isbns=(.*)$', 1), ',')) END AS BIGINT) AS n_requested, CAST(CASE WHEN outcome = 'ok' THEN json_array_length(body::JSON -> 'data') ELSE 0 END AS BIGINT) AS n_books, CAST(CASE WHEN outcome = 'ok' THEN len(list_filter(json_extract(body::JSON, '$.data[*]'), lambda b: coalesce(json_type(b -> 'authors'), 'NULL') <> 'ARRAY')) ELSE 0 END AS BIGINT) AS n_bad_authors FROM classified
