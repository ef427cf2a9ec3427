-- One reply per request_id from the distinct chunks, in seq order.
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
)
SELECT request_id, job_id, text, finish_reason, n_chunks, done,
       done AND no_gap AND NOT error_event AND NOT invalid_json AS complete
FROM a
