-- uses: valid_records
SELECT * EXCLUDE (record_id, published_at) REPLACE (is_closed::INTEGER AS is_closed), published_at AS updated_at
FROM valid_records
QUALIFY record_id = max(record_id) OVER (PARTITION BY exchange, symbol, timeframe, open_time)
