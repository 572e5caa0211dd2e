-- uses: minute_candles
SELECT exchange, symbol, open_time::DATE AS trade_date, first(open_price ORDER BY open_time) AS day_open,
       max(high_price) AS day_high, min(low_price) AS day_low, last(close_price ORDER BY open_time) AS day_close,
       sum(volume) AS day_volume, sum(quote_volume) AS day_quote_volume, sum(trade_count)::BIGINT AS day_trade_count
FROM minute_candles GROUP BY ALL
