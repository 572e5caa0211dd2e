-- The newest minute candles, each with its age in days.
-- uses: newest_candles, clock
SELECT newest_candles.*, (now_ms - epoch_ms(open_time)) / 86400000 AS age_days
FROM newest_candles, clock
WHERE timeframe = '1m'
