-- uses: hourly_bars
SELECT exchange, symbol, hour_start AS last_hour, volume AS last_hour_vol, quote_volume AS last_hour_quote_vol,
       avg(volume) OVER market AS avg_hourly_vol,
       (volume - avg_hourly_vol) / nullif(stddev_pop(volume) OVER market, 0) AS volume_zscore
FROM hourly_bars
WINDOW market AS (PARTITION BY exchange, symbol)
QUALIFY hour_start = max(hour_start) OVER market
