-- uses: hourly_bars, wide_ranges, long_wicks, clock
SELECT exchange, symbol, 'unusual_volume' AS anomaly_type, hour_start AS event_time,
       (volume - avg(volume) OVER market) / nullif(stddev_pop(volume) OVER market, 0) AS score
FROM hourly_bars, clock
WINDOW market AS (PARTITION BY exchange, symbol)
QUALIFY score > 2 AND hour_start >= now_time - INTERVAL 24 HOUR
UNION ALL SELECT exchange, symbol, 'wide_range', open_time, range_zscore FROM wide_ranges
UNION ALL SELECT exchange, symbol, 'long_wick', open_time, greatest(upper_wick_ratio, lower_wick_ratio) FROM long_wicks
