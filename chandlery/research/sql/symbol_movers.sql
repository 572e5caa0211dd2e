-- uses: minute_candles
SELECT symbol, first(open_price ORDER BY open_time, exchange) AS open_24h,
       first(close_price ORDER BY open_time DESC, exchange) AS close_24h,
       max(high_price) AS high_24h, min(low_price) AS low_24h,
       (close_24h - open_24h) / nullif(open_24h, 0) * 100 AS pct_change_24h, sum(quote_volume) / 1e6 AS quote_vol_m
FROM minute_candles WHERE age_days <= 1 GROUP BY symbol
