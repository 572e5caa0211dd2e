-- Now, in a lake that holds only backfilled candles.
-- uses: historical_backfill
SELECT epoch_ms(max(open_time)) AS now_ms, max(open_time) AS now_time FROM historical_backfill
