-- One reassembled reply per streamed response with its first error and completeness.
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
),
a AS (
    SELECT response_id,
           string_agg(coalesce(delta, ''), '' ORDER BY seq) AS text,
           arg_max(finish_reason, seq) FILTER (WHERE finish_reason IS NOT NULL) AS finish_reason,
           count(*) AS n_events,
           bool_or(done) AS done,
           arg_min(error, seq) FILTER (WHERE error IS NOT NULL AND error <> 'invalid_json') AS event_error,
           bool_or(error = 'invalid_json') AS any_invalid
    FROM ev GROUP BY response_id
)
SELECT s.response_id, s.job_id,
       coalesce(a.text, '') AS text,
       a.finish_reason,
       coalesce(a.n_events, 0)::INT AS n_events,
       coalesce(a.done, false) AS done,
       coalesce(a.done, false) AND coalesce(s.error, a.event_error,
                CASE WHEN a.any_invalid THEN 'invalid_json' END,
                CASE WHEN s.status <> 200 THEN 'http ' || s.status::VARCHAR END) IS NULL AS complete,
       coalesce(s.error, a.event_error,
                CASE WHEN a.any_invalid THEN 'invalid_json' END,
                CASE WHEN s.status <> 200 THEN 'http ' || s.status::VARCHAR END) AS error
FROM stream_bodies s LEFT JOIN a ON s.response_id = a.response_id
