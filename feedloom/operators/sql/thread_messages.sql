-- Each thread's distinct rows ordered by turn, sent_at, role, content (null first), with the role check.
WITH d AS (SELECT DISTINCT thread_id, turn, role, content, sent_at FROM chat_turns),
m AS (
    SELECT thread_id,
           list({'role': role, 'content': content} ORDER BY turn, sent_at, role, content NULLS FIRST) AS messages
    FROM d GROUP BY thread_id
),
r AS (
    SELECT thread_id, messages,
           CASE WHEN messages[1].role = 'system'
                THEN list_transform(messages[2:], lambda x: x.role)
                ELSE list_transform(messages, lambda x: x.role) END AS body
    FROM m
)
SELECT thread_id, messages, len(messages)::INT AS n_turns,
       coalesce(list_bool_and(list_transform(body, lambda x, i: x = CASE WHEN i % 2 = 1 THEN 'user' ELSE 'assistant' END)), true) AS roles_ok
FROM r
