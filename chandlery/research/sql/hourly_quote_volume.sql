-- uses: minute_candles
SELECT symbol, date_trunc('hour', open_time) AS hour_start, sum(quote_volume) / 1e6 AS quote_vol_m
FROM minute_candles WHERE age_days <= 1 GROUP BY ALL
