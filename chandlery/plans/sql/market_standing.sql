-- What the gold tables hold for each market with minute candles.
-- uses: minute_candles, latest_volatility, dim_coin
SELECT exchange, symbol, candle_count, day_count, last_open_time, last_close,
       realized_vol_7d, realized_vol_30d, avg_true_range,
       (SELECT count(*) FROM dim_coin WHERE dim_coin.symbol = split_part(stored.symbol, '/', 1)) AS coin_count
FROM (
    SELECT exchange, symbol, count(*) AS candle_count, count(DISTINCT open_time::DATE) AS day_count,
           max(open_time) AS last_open_time, arg_max(close_price, open_time) AS last_close
    FROM minute_candles GROUP BY ALL
) AS stored
JOIN latest_volatility USING (exchange, symbol)
