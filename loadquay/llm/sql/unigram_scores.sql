WITH texts AS (
    SELECT doc_id, crc32 % 7 = 2 AS held_out,
           list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '') AS tokens
    FROM (
        SELECT *, xor(list_reduce(
            [4294967295] || [ord(digit)::BIGINT FOR digit IN string_split(doc_id::VARCHAR, '')],
            lambda crc, byte: list_reduce(
                [xor(crc, byte)] || range(8),
                lambda value, step: xor(value >> 1, (value & 1) * 3988292384))), 4294967295) AS crc32
        FROM documents)),
tokens AS (SELECT doc_id, held_out, unnest(tokens) AS token FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
