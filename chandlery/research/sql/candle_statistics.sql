-- uses: minute_candles
SELECT exchange, symbol, count(*) AS total_candles, avg(change) AS avg_pct_change, stddev_pop(change) AS std_pct_change,
       avg(high_price - low_price) AS avg_range, max(high_price - low_price) AS max_range,
       100 * avg((close_price >= open_price)::INTEGER) AS pct_bullish, avg(volume) AS avg_volume,
       max(volume) AS max_volume
FROM (SELECT *, round((close_price - open_price) / nullif(open_price, 0) * 100, 4) AS change FROM minute_candles)
WHERE age_days <= 30 GROUP BY ALL
