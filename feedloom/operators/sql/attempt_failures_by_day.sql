-- Stored buffered responses per model, UTC day of receipt and problem kind, with the distinct jobs behind them.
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
k AS (
    SELECT e.job_id, j.model, (e.received_at AT TIME ZONE 'UTC')::DATE AS day,
           CASE WHEN err IS NULL THEN NULL
                WHEN e.status IS NULL OR e.error IS NOT NULL THEN 'transport'
                WHEN e.status = 429 THEN 'rate_limited'
                WHEN e.status BETWEEN 500 AND 599 THEN 'server_error'
                WHEN e.status <> 200 THEN 'client_error'
                WHEN err = 'invalid_json' THEN 'invalid_json'
                WHEN err = 'empty_choices' THEN 'empty_choices'
                ELSE 'error_body' END AS problem
    FROM e LEFT JOIN prompt_jobs j ON j.job_id = e.job_id
)
SELECT model, day, problem, count(*) AS responses, count(DISTINCT job_id) AS jobs
FROM k
GROUP BY model, day, problem
