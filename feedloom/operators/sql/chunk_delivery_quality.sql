-- Per reply in the log: rows, repeats, missing seqs, late seqs and the greatest lag in milliseconds.
WITH s AS (
    SELECT request_id, seq, count(*) AS n,
           min(epoch_us(ingested_at) - epoch_us(ts)) AS min_lag,
           max(epoch_us(ingested_at) - epoch_us(ts)) AS max_lag
    FROM chunk_log GROUP BY request_id, seq
)
SELECT request_id,
       sum(n)::BIGINT AS rows,
       sum(n - 1)::BIGINT AS repeats,
       (max(seq) + 1 - count(*))::BIGINT AS missing,
       count(*) FILTER (WHERE min_lag > 900000000)::BIGINT AS late,
       floor(max(max_lag) / 1000)::BIGINT AS max_lag_ms
FROM s GROUP BY request_id
