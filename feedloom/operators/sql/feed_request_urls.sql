-- Form-encoded search URL of every planned page (DuckDB writes a space as %20, a form as '+').
WITH p AS (
    SELECT category, n_papers, batch_size, unnest(range(0, n_papers, batch_size)) AS start
    FROM feed_specs
    WHERE n_papers > 0 AND batch_size > 0
)
SELECT category,
       start::BIGINT AS start,
       least(batch_size, n_papers - start)::BIGINT AS max_results,
       'https://feed.example.org/api/query?search_query='
           || replace(url_encode('cat:' || category), '%20', '+')
           || '&start=' || start::VARCHAR
           || '&max_results=' || least(batch_size, n_papers - start)::VARCHAR
           || '&sortBy=submittedDate&sortOrder=descending' AS url
FROM p
