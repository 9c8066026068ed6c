-- Each message with its value as text in body, which is null unless the value is a JSON object.
SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
FROM (SELECT *, try(decode(message_value)) AS text FROM topic_messages)
