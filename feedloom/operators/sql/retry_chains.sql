-- Each buffered job's statuses in arrival order and whether any attempt succeeded.
WITH p AS (
    SELECT *, body IS NOT NULL AND json_valid(body) AS parsed FROM completion_log
),
e AS (
    SELECT *, status = 200 AND parsed AND coalesce(try(json_array_length(body, '$.choices')), 0) > 0 AS ok FROM p
)
SELECT job_id,
       list(status ORDER BY received_at, response_id) AS statuses,
       min(received_at) AS first_at,
       max(received_at) AS last_at,
       bool_or(coalesce(ok, false)) AS succeeded
FROM e GROUP BY job_id
