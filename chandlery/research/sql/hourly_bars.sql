-- uses: minute_candles
SELECT *, CASE WHEN close_price >= open_price THEN 'green' ELSE 'red' END AS bar_color
FROM (
    SELECT exchange, symbol, date_trunc('hour', open_time) AS hour_start, arg_min(open_price, open_time) AS open_price,
           max(high_price) AS high_price, min(low_price) AS low_price, arg_max(close_price, open_time) AS close_price,
           fsum(volume) AS volume, sum(quote_volume) AS quote_volume
    FROM minute_candles WHERE age_days <= 30 GROUP BY ALL
)
