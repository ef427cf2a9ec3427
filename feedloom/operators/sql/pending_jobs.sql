-- Jobs without a successful reply in the store their mode writes to; never_sent when no reply table has them.
WITH d AS (SELECT DISTINCT request_id, job_id, seq, payload FROM chunk_log),
ev AS (
    SELECT request_id, job_id, seq,
           payload = '[DONE]' AS done,
           payload <> '[DONE]' AND (NOT json_valid(payload) OR try(json_extract_string(payload, '$.error.message')) IS NOT NULL) AS bad
    FROM d
),
s AS (
    SELECT any_value(job_id) AS job_id,
           bool_or(done) AND min(seq) = 0 AND max(seq) = count(*) - 1 AND NOT bool_or(bad) AS complete
    FROM ev GROUP BY request_id
),
cp AS (
    SELECT job_id,
           status = 200 AND body IS NOT NULL AND json_valid(body)
               AND coalesce(try(json_array_length(body, '$.choices')), 0) > 0 AS ok
    FROM completion_log
),
b AS (
    SELECT response_id, job_id, status, error,
           coalesce(list_filter(
               list_transform(string_split(body, chr(10)),
                              lambda x: CASE WHEN suffix(x, chr(13)) THEN x[1:length(x) - 1] ELSE x END),
               lambda x: starts_with(x, 'data:')), []) AS lines
    FROM stream_bodies
),
bp AS (
    SELECT job_id, status, error, list_transform(lines, lambda x: regexp_replace(x, '^data: ?', '')) AS payloads FROM b
),
bf AS (
    SELECT job_id,
           coalesce(status = 200, false) AND error IS NULL
           AND coalesce(list_bool_or(list_transform(payloads, lambda p: p = '[DONE]')), false)
           AND NOT coalesce(list_bool_or(list_transform(payloads, lambda p: p <> '[DONE]' AND NOT json_valid(p))), false)
           AND NOT coalesce(list_bool_or(list_transform(payloads, lambda p: p <> '[DONE]' AND json_valid(p)
                                AND try(json_extract_string(p, '$.error.message')) IS NOT NULL)), false) AS ok
    FROM bp
),
success AS (
    SELECT j.job_id FROM prompt_jobs j
    WHERE (NOT j.stream AND j.job_id IN (SELECT job_id FROM cp WHERE ok))
       OR (j.stream AND (j.job_id IN (SELECT job_id FROM bf WHERE ok) OR j.job_id IN (SELECT job_id FROM s WHERE complete)))
),
seen AS (
    SELECT job_id FROM completion_log UNION SELECT job_id FROM stream_bodies UNION SELECT job_id FROM chunk_log
)
SELECT j.job_id, j.stream,
       CASE WHEN j.job_id IN (SELECT job_id FROM seen) THEN 'failed' ELSE 'never_sent' END AS reason
FROM prompt_jobs j
WHERE j.job_id NOT IN (SELECT job_id FROM success)
