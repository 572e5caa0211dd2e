-- The last day's candles whose range has a z-score above 3 among those of the last week.
-- uses: minute_candles
SELECT exchange, symbol, open_time, open_price, high_price, low_price, close_price,
       high_price - low_price AS candle_range,
       (candle_range - avg(candle_range) OVER market) / nullif(stddev_pop(candle_range) OVER market, 0) AS range_zscore,
       (close_price >= open_price)::INTEGER AS is_bullish
FROM minute_candles WHERE age_days <= 7
WINDOW market AS (PARTITION BY exchange, symbol)
QUALIFY age_days <= 1 AND range_zscore > 3
