-- The last closed record of each minute candle.
-- uses: valid_records
SELECT * FROM valid_records
WHERE is_closed AND timeframe = '1m'
QUALIFY record_id = max(record_id) OVER (PARTITION BY exchange, symbol, open_time)
