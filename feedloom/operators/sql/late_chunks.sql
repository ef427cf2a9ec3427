-- Distinct (request_id, seq) whose every copy arrived more than 15 minutes after it was emitted.
WITH g AS (
    SELECT request_id, seq,
           min(epoch_us(ingested_at) - epoch_us(ts)) AS min_lag,
           arg_min(ts, ingested_at) AS ts,
           min(ingested_at) AS ingested_at
    FROM chunk_log GROUP BY request_id, seq
)
SELECT request_id, seq, ts, ingested_at,
       floor((epoch_us(ingested_at) - epoch_us(ts)) / 1000000)::BIGINT AS lateness_s
FROM g WHERE min_lag > 900000000
