-- uses: minute_candles
WITH lengths(name, minutes) AS (
    VALUES ('3m', 3), ('5m', 5), ('15m', 15), ('30m', 30), ('1h', 60), ('2h', 120), ('4h', 240), ('6h', 360),
           ('8h', 480), ('12h', 720), ('1d', 1440)
)
SELECT exchange, symbol, name AS timeframe, time_bucket(to_minutes(minutes), m.open_time) AS open_time,
       arg_min(open_price, m.open_time) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, m.open_time) AS close_price, sum(volume) AS volume, sum(quote_volume) AS quote_volume,
       sum(trade_count)::BIGINT AS trade_count, count(*) AS minute_count
FROM minute_candles AS m, lengths GROUP BY ALL
