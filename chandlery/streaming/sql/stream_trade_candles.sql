-- uses: punctual_trades
SELECT exchange, symbol, minute_start AS open_time, first(price ORDER BY trade_time, trade_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY trade_time, trade_id) AS close_price,
       sum(quantity) AS volume, sum(price * quantity) AS quote_volume, count(*) AS trade_count
FROM punctual_trades GROUP BY ALL
