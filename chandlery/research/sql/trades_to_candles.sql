-- uses: sound_trades
SELECT exchange, symbol, open_time, open_time + INTERVAL 59999 MILLISECOND AS close_time,
       first(price ORDER BY trade_time, trade_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_time, trade_id) AS close_price, sum(quantity) AS volume,
       sum(price * quantity) AS quote_volume, count(*) AS trade_count,
       coalesce(sum(quantity) FILTER (is_buyer_maker = 0), 0) AS taker_buy_volume
FROM (SELECT *, date_trunc('minute', trade_time) AS open_time FROM sound_trades)
GROUP BY ALL
