-- One parsed reply or error per job, from its final attempt.
WITH p AS (
    SELECT *, body IS NOT NULL AND json_valid(body) AS parsed
    FROM completion_log
),
e AS (
    SELECT *,
           CASE WHEN status = 200 AND parsed AND coalesce(try(json_array_length(body, '$.choices')), 0) > 0 THEN NULL
                ELSE coalesce(error,
                              CASE WHEN parsed THEN json_extract_string(body, '$.error.message') END,
                              CASE WHEN parsed THEN json_extract_string(body, '$.message') END,
                              CASE WHEN NOT parsed THEN 'invalid_json' END,
                              'empty_choices') END AS err
    FROM p
),
r AS (
    SELECT *,
           row_number() OVER (PARTITION BY job_id ORDER BY attempt DESC, received_at DESC, response_id DESC) AS rn,
           count(*) OVER (PARTITION BY job_id) AS attempts
    FROM e
),
f AS (
    SELECT job_id, attempts, status, received_at, err AS error,
           CASE WHEN err IS NULL THEN json_extract_string(body, '$.choices[0].message.content') END AS content,
           CASE WHEN err IS NULL THEN json_extract_string(body, '$.choices[0].finish_reason') END AS finish_reason,
           CASE WHEN parsed THEN json_extract(body, '$.usage.prompt_tokens')::BIGINT END AS prompt_tokens,
           CASE WHEN parsed THEN json_extract(body, '$.usage.completion_tokens')::BIGINT END AS completion_tokens
    FROM r WHERE rn = 1
)
SELECT f.job_id, j.model, f.attempts::BIGINT AS attempts, f.status, f.content, f.finish_reason,
       f.prompt_tokens, f.completion_tokens, f.error
FROM f LEFT JOIN prompt_jobs j ON f.job_id = j.job_id
