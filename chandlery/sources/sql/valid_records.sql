-- The valid records of the candle topic.
-- uses: decoded_payloads
SELECT id AS record_id, * EXCLUDE (id, source) FROM decoded_payloads WHERE source = 'record'
