-- Every turn with null as '', each run of Python's 29 whitespace code points as one space, ends trimmed.
SELECT thread_id, turn, role,
       trim(regexp_replace(coalesce(content, ''), '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS clean
FROM chat_turns
