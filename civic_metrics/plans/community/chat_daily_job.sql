WITH channels AS (
    SELECT entry
    FROM {{valid_pages}}, unnest(json_extract(body, '$.channels[*]')) AS listed (entry)
    WHERE endpoint = 'chat_channels' AND (entry ->> 'is_archived') IS DISTINCT FROM 'true'
), messages AS (
    SELECT unnest(json_extract(body, '$.messages[*]')) AS entry
    FROM {{valid_pages}}
    WHERE endpoint = 'chat_messages' AND parent IN (SELECT entry ->> 'id' FROM channels)
), facts (day, users, channels, messages, replies) AS (
    SELECT DATE '2022-07-01', coalesce(sum(json_array_length(body, '$.members')), 0), 0, 0, 0
    FROM {{valid_pages}}
    WHERE endpoint = 'chat_members' AND fetched_at::DATE = DATE '2022-07-01'
    UNION ALL
    SELECT make_timestamp((entry ->> 'created')::BIGINT * 1000000)::DATE, 0, 1, 0, 0 FROM channels
    UNION ALL
    SELECT epoch_ms(TRY_CAST(regexp_extract(entry ->> 'ts', '^(\d{1,10})(\.\d+)?$', 1) AS BIGINT) * 1000)::DATE,
           0, 0, 1, coalesce(json_array_length(entry, '$.replies'), 0)
    FROM messages
)
SELECT day, sum(users)::BIGINT AS num_registered_users, sum(channels)::BIGINT AS num_channels,
       sum(messages)::BIGINT AS num_messages, sum(replies)::BIGINT AS num_replies
FROM facts
WHERE day IS NOT NULL
GROUP BY day
