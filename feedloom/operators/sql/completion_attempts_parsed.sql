-- Every raw buffered attempt parsed: content and usage, the first error found, and whether a retry may help.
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
)
SELECT response_id, job_id, attempt,
       CASE WHEN err IS NULL THEN json_extract_string(body, '$.choices[0].message.content') END AS content,
       CASE WHEN err IS NULL THEN json_extract_string(body, '$.choices[0].finish_reason') END AS finish_reason,
       CASE WHEN parsed THEN json_extract(body, '$.usage.prompt_tokens')::BIGINT END AS prompt_tokens,
       CASE WHEN parsed THEN json_extract(body, '$.usage.completion_tokens')::BIGINT END AS completion_tokens,
       err AS error,
       coalesce(status = 429 OR status BETWEEN 500 AND 599 OR (status IS NULL AND error IS NOT NULL), false) AS retryable
FROM e
