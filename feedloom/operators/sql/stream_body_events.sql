-- The data events of every streamed body with status 200, numbered from 0.
WITH b AS (
    SELECT response_id, body FROM stream_bodies WHERE status = 200 AND body IS NOT NULL
),
l AS (
    SELECT response_id,
           list_filter(
               list_transform(string_split(body, chr(10)),
                              lambda x: CASE WHEN suffix(x, chr(13)) THEN x[1:length(x) - 1] ELSE x END),
               lambda x: starts_with(x, 'data:')) AS lines
    FROM b
),
u AS (
    SELECT response_id, unnest(range(len(lines))) AS seq, regexp_replace(unnest(lines), '^data: ?', '') AS payload
    FROM l
),
ev AS (
    SELECT response_id, seq::INT AS seq,
           payload = '[DONE]' AS done,
           CASE WHEN payload <> '[DONE]' AND json_valid(payload) THEN json_extract_string(payload, '$.choices[0].delta.content') END AS delta,
           CASE WHEN payload <> '[DONE]' AND json_valid(payload) THEN json_extract_string(payload, '$.choices[0].finish_reason') END AS finish_reason,
           CASE WHEN payload = '[DONE]' THEN NULL
                WHEN NOT json_valid(payload) THEN 'invalid_json'
                ELSE json_extract_string(payload, '$.error.message') END AS error
    FROM u
)
SELECT response_id, seq, delta, finish_reason, done, error FROM ev
