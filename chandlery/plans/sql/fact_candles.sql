-- uses: newest_candles
SELECT * EXCLUDE (ingested_at), close_price - open_price AS price_change,
       round(price_change / nullif(open_price, 0) * 100, 4) AS price_change_pct,
       high_price - low_price AS candle_range, (close_price >= open_price)::INTEGER AS is_bullish,
       open_time::DATE AS partition_date
FROM newest_candles
