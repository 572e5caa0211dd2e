-- uses: minute_candles
WITH hours AS (
    SELECT exchange, symbol, '1h' AS timeframe, date_trunc('hour', open_time) AS period_start,
           fsum(volume) AS total_volume
    FROM minute_candles GROUP BY ALL
)
SELECT *, avg(total_volume) OVER market AS avg_volume,
       (total_volume - avg_volume) / nullif(stddev_pop(total_volume) OVER market, 0) AS volume_zscore,
       CASE WHEN volume_zscore > 2 THEN 1 ELSE 0 END AS is_volume_spike
FROM hours
WINDOW market AS (PARTITION BY exchange, symbol)
