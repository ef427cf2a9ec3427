-- Per reply with content: milliseconds from job submission to the first non-empty delta and to the last chunk.
WITH d AS (SELECT DISTINCT request_id, job_id, seq, ts, payload FROM chunk_log),
e AS (
    SELECT *, CASE WHEN payload <> '[DONE]' AND json_valid(payload)
                   THEN json_extract_string(payload, '$.choices[0].delta.content') END AS delta
    FROM d
),
g AS (
    SELECT request_id, any_value(job_id) AS job_id,
           min(ts) FILTER (WHERE delta IS NOT NULL AND delta <> '') AS first_content_ts,
           max(ts) AS last_ts
    FROM e GROUP BY request_id
)
SELECT g.request_id, g.job_id, g.first_content_ts,
       floor((epoch_us(g.first_content_ts) - epoch_us(j.submitted_at)) / 1000)::BIGINT AS delay_ms,
       floor((epoch_us(g.last_ts) - epoch_us(j.submitted_at)) / 1000)::BIGINT AS total_ms
FROM g LEFT JOIN prompt_jobs j ON g.job_id = j.job_id
WHERE g.first_content_ts IS NOT NULL
