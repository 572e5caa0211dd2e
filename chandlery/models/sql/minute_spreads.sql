-- The spread of each minute in which at least two exchanges have a positive close for a symbol.
-- uses: minute_candles
SELECT symbol, open_time, count(*) AS exchange_count,
       first(exchange ORDER BY close_price, exchange) AS low_exchange, min(close_price) AS low_close,
       first(exchange ORDER BY close_price DESC, exchange) AS high_exchange, max(close_price) AS high_close,
       high_close - low_close AS spread, spread / low_close * 100 AS spread_pct
FROM minute_candles WHERE close_price > 0
GROUP BY symbol, open_time HAVING count(*) >= 2
