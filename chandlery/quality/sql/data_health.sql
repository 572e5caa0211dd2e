-- uses: newest_candles, clock
SELECT exchange, symbol, timeframe, count(*) AS total_candles, min(open_time) AS earliest, max(open_time) AS latest,
       (now_ms - epoch_ms(latest)) // 1000 AS seconds_since_last,
       total_candles * 100 / MAP {'1m': 43200, '1h': 720, '1d': 30}[timeframe] AS completeness_pct,
       CASE WHEN seconds_since_last > 300 THEN 'STALE' ELSE 'OK' END AS freshness_status
FROM newest_candles, clock GROUP BY exchange, symbol, timeframe, now_ms
