-- Pages of every valid harvest order: offsets 0, size, 2*size, ... below n_papers; the last page is short.
WITH p AS (
    SELECT category, n_papers, batch_size, unnest(range(0, n_papers, batch_size)) AS start
    FROM feed_specs
    WHERE n_papers > 0 AND batch_size > 0
)
SELECT category, start::BIGINT AS start, least(batch_size, n_papers - start)::BIGINT AS max_results
FROM p
