WITH channels AS (
    SELECT DISTINCT entry ->> 'id' AS channel
    FROM {{valid_pages}}, unnest(json_extract(body, '$.channels[*]')) AS listed (entry)
    WHERE endpoint = 'chat_channels' AND channel IS NOT NULL AND (entry ->> 'is_archived') IS DISTINCT FROM 'true'
), messages AS (
    SELECT parent AS channel, entry ->> 'user' AS writer, entry ->> 'ts' AS ts,
           max(coalesce(json_array_length(entry, '$.replies'), 0)) AS replies
    FROM {{valid_pages}}, unnest(json_extract(body, '$.messages[*]')) AS listed (entry)
    WHERE endpoint = 'chat_messages' AND regexp_full_match(ts, '\d{1,10}(\.\d+)?')
    GROUP BY ALL
)
SELECT channel, count(ts) AS messages, count(DISTINCT writer) AS writers, coalesce(sum(replies), 0)::BIGINT AS replies,
       make_timestamp(max(split_part(ts, '.', 1)::BIGINT) * 1000000)::DATE AS last_message,
       coalesce(DATE '2022-07-01' - last_message > 90, true) AS dormant
FROM channels LEFT JOIN messages USING (channel)
GROUP BY channel
