-- The sound trades that were ingested within ten minutes.
-- uses: sound_trades
SELECT *, date_trunc('minute', trade_time) AS minute_start
FROM sound_trades WHERE ingested_at <= trade_time + INTERVAL 10 MINUTE
