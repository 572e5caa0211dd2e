-- uses: decoded_payloads
SELECT exchange, symbol, timeframe, open_time, open_price, high_price, low_price, close_price, volume, quote_volume,
       trade_count, id AS letter_id, count(*) OVER candle AS letter_count,
       CASE WHEN EXISTS (
           SELECT 1 FROM bronze_klines AS b
           WHERE b.exchange = l.exchange AND b.symbol = l.symbol AND b.timeframe = l.timeframe
             AND b.open_time = epoch_ms(l.open_time)
       ) THEN 'already_stored' ELSE 'restored' END AS outcome
FROM decoded_payloads AS l
WHERE source = 'letter' AND is_closed
WINDOW candle AS (PARTITION BY exchange, symbol, timeframe, open_time)
QUALIFY id = max(id) OVER candle
