-- Threads with exact repeated rows or with different rows sharing a turn number.
WITH g AS (
    SELECT thread_id, turn, role, content, sent_at, count(*) AS c
    FROM chat_turns GROUP BY ALL
),
t AS (
    SELECT thread_id, turn, sum(c) AS rows, count(*) AS variants, sum(c - 1) AS repeats
    FROM g GROUP BY thread_id, turn
)
SELECT thread_id,
       sum(rows)::BIGINT AS rows,
       sum(repeats)::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE variants >= 2)::BIGINT AS colliding_turns
FROM t GROUP BY thread_id
HAVING sum(repeats) > 0 OR count(*) FILTER (WHERE variants >= 2) > 0
