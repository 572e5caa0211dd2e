-- The publisher's dead letters, without their explanation in free words.
-- uses: checked_messages
SELECT message_id, reason, to_base64(encode(body)) AS raw_b64, 'klines.raw' AS topic, received_at
FROM checked_messages WHERE reason IS NOT NULL
