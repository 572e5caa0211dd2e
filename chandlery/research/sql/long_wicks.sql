-- The last day's candles with a wick over twice their body.
-- uses: minute_candles
SELECT exchange, symbol, open_time, open_price, high_price, low_price, close_price,
       abs(close_price - open_price) AS body, high_price - greatest(open_price, close_price) AS upper_wick,
       least(open_price, close_price) - low_price AS lower_wick,
       upper_wick / body AS upper_wick_ratio, lower_wick / body AS lower_wick_ratio,
       CASE WHEN close_price >= open_price THEN 'bullish' ELSE 'bearish' END AS candle_dir
FROM minute_candles
WHERE age_days <= 1 AND body > 0 AND greatest(upper_wick_ratio, lower_wick_ratio) > 2
