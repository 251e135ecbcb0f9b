-- Every message, with `body` set if its payload is a JSON object.
SELECT *, CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN try_cast(text AS JSON) END AS body
FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)
