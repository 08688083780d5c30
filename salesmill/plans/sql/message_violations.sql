SELECT message_id, field_name, violation FROM message_fields WHERE violation IS NOT NULL
UNION ALL
SELECT message_id, 'payload', 'malformed' FROM message_bodies WHERE body IS NULL
