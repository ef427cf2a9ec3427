-- Words over all message contents (thread turns, or the prompt) plus the reply cap against 1,024 tokens.
WITH d AS (SELECT DISTINCT thread_id, turn, role, content, sent_at FROM chat_turns),
tw AS (
    SELECT thread_id, sum(len(regexp_extract_all(coalesce(content, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS words
    FROM d GROUP BY thread_id
),
j AS (
    SELECT p.job_id,
           CASE WHEN p.thread_id IS NOT NULL THEN coalesce(tw.words, 0)
                ELSE len(regexp_extract_all(coalesce(p.prompt, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) END::BIGINT AS tokens,
           coalesce(p.max_tokens, 128)::BIGINT AS max_tokens
    FROM prompt_jobs p LEFT JOIN tw ON p.thread_id = tw.thread_id
)
SELECT job_id, tokens, max_tokens,
       tokens + max_tokens <= 1024 AS fits,
       greatest(tokens + max_tokens - 1024, 0)::BIGINT AS overflow
FROM j
