-- The minute candles after an incremental update.
-- uses: incremental_update
SELECT *, 0 AS trade_count FROM incremental_update WHERE timeframe = '1m'
