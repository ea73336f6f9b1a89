WITH seen AS (
    SELECT topic, received_at, member.key AS member_name,
           CASE WHEN regexp_full_match(member.value::VARCHAR, '-?\d+') THEN 'integer'
                WHEN member.type = 'DOUBLE' THEN 'fraction'
                WHEN member.type = 'VARCHAR' THEN 'string'
                ELSE lower(member.type) END AS json_type
    FROM decoded_messages, json_each(body) AS member
    UNION ALL
    SELECT topic, received_at, NULL, 'unreadable' FROM decoded_messages WHERE NOT is_object
)
SELECT topic, member_name, json_type, count(*) AS messages,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM seen GROUP BY ALL
