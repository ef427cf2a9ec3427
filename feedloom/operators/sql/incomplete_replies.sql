-- Streamed replies from bodies and from the log that did not finish cleanly, with the first reason.
WITH d AS (SELECT DISTINCT request_id, job_id, seq, payload FROM chunk_log),
ev AS (
    SELECT request_id, job_id, seq,
           payload = '[DONE]' AS done,
           CASE WHEN payload <> '[DONE]' AND json_valid(payload) THEN json_extract_string(payload, '$.choices[0].delta.content') END AS delta,
           CASE WHEN payload <> '[DONE]' AND json_valid(payload) THEN json_extract_string(payload, '$.choices[0].finish_reason') END AS finish_reason,
           CASE WHEN payload = '[DONE]' THEN NULL
                WHEN NOT json_valid(payload) THEN 'invalid_json'
                ELSE json_extract_string(payload, '$.error.message') END AS error
    FROM d
),
a AS (
    SELECT request_id, any_value(job_id) AS job_id,
           string_agg(coalesce(delta, ''), '' ORDER BY seq) AS text,
           arg_max(finish_reason, seq) FILTER (WHERE finish_reason IS NOT NULL) AS finish_reason,
           count(*)::INT AS n_chunks,
           bool_or(done) AS done,
           min(seq) = 0 AND max(seq) = count(*) - 1 AS no_gap,
           coalesce(bool_or(error IS NOT NULL AND error <> 'invalid_json'), false) AS error_event,
           coalesce(bool_or(error = 'invalid_json'), false) AS invalid_json
    FROM ev GROUP BY request_id
),
b AS (
    SELECT s.response_id, s.job_id, s.status, s.error,
           coalesce(list_filter(
               list_transform(string_split(s.body, chr(10)),
                              lambda x: CASE WHEN suffix(x, chr(13)) THEN x[1:length(x) - 1] ELSE x END),
               lambda x: starts_with(x, 'data:')), []) AS lines
    FROM stream_bodies s
),
bp AS (
    SELECT response_id, job_id, status, error,
           list_transform(lines, lambda x: regexp_replace(x, '^data: ?', '')) AS payloads
    FROM b
),
bf AS (
    SELECT response_id, job_id, status, error,
           list_bool_or(list_transform(payloads, lambda p: p = '[DONE]')) AS done,
           list_bool_or(list_transform(payloads, lambda p: p <> '[DONE]' AND NOT json_valid(p))) AS invalid,
           list_bool_or(list_transform(payloads, lambda p: p <> '[DONE]' AND json_valid(p)
                                                       AND try(json_extract_string(p, '$.error.message')) IS NOT NULL)) AS error_event
    FROM bp
)
SELECT 'body' AS source, response_id::VARCHAR AS reply_id, job_id,
       CASE WHEN status IS NULL OR error IS NOT NULL THEN 'transport'
            WHEN status <> 200 THEN 'http'
            WHEN coalesce(error_event, false) THEN 'error_event'
            WHEN coalesce(invalid, false) THEN 'invalid_json'
            ELSE 'no_done' END AS reason
FROM bf
WHERE NOT (coalesce(status = 200, false) AND error IS NULL AND coalesce(done, false) AND NOT coalesce(error_event, false) AND NOT coalesce(invalid, false))
UNION ALL
SELECT 'log', request_id, job_id,
       CASE WHEN error_event THEN 'error_event'
            WHEN invalid_json THEN 'invalid_json'
            WHEN NOT no_gap THEN 'gap'
            ELSE 'no_done' END
FROM a
WHERE NOT (done AND no_gap AND NOT error_event AND NOT invalid_json)
