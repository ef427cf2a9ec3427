-- Tokens spent per paper: every buffered attempt with usage costs once per (job, attempt).
WITH p AS (
    SELECT *, body IS NOT NULL AND json_valid(body) AS parsed
    FROM completion_log
),
e AS (
    SELECT job_id, attempt,
           status = 200 AND parsed AND coalesce(try(json_array_length(body, '$.choices')), 0) > 0 AS ok,
           CASE WHEN parsed THEN json_extract(body, '$.usage.prompt_tokens')::BIGINT END AS prompt_tokens,
           CASE WHEN parsed THEN json_extract(body, '$.usage.completion_tokens')::BIGINT END AS completion_tokens
    FROM p
),
a AS (
    SELECT job_id, attempt, max(prompt_tokens) AS prompt_tokens, max(completion_tokens) AS completion_tokens,
           bool_or(coalesce(ok, false)) AS ok
    FROM e GROUP BY job_id, attempt
),
per_job AS (
    SELECT job_id, count(*) AS attempts, sum(coalesce(prompt_tokens, 0)) AS prompt_tokens,
           sum(coalesce(completion_tokens, 0)) AS completion_tokens, bool_or(ok) AS ok
    FROM a GROUP BY job_id
)
SELECT j.paper_id,
       count(*)::BIGINT AS jobs,
       count(*) FILTER (WHERE NOT j.stream)::BIGINT AS buffered_jobs,
       count(*) FILTER (WHERE NOT j.stream AND c.ok)::BIGINT AS answered_jobs,
       coalesce(sum(c.attempts) FILTER (WHERE NOT j.stream), 0)::BIGINT AS attempts,
       coalesce(sum(c.prompt_tokens) FILTER (WHERE NOT j.stream), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(c.completion_tokens) FILTER (WHERE NOT j.stream), 0)::BIGINT AS completion_tokens
FROM prompt_jobs j LEFT JOIN per_job c ON c.job_id = j.job_id
WHERE j.paper_id IS NOT NULL
GROUP BY j.paper_id
