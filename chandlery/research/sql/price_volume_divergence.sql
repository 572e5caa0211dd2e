-- uses: minute_candles
WITH hours AS (
    SELECT exchange, symbol, date_trunc('hour', open_time) AS hour_start,
           (arg_max(close_price, open_time) - arg_min(open_price, open_time))
               / nullif(arg_min(open_price, open_time), 0) * 100 AS price_move_pct,
           fsum(volume) AS volume
    FROM minute_candles WHERE age_days <= 7 GROUP BY ALL
)
SELECT *, (volume - avg(volume) OVER market) / nullif(stddev_pop(volume) OVER market, 0) AS vol_zscore,
       avg(abs(price_move_pct)) OVER market AS avg_move_pct,
       CASE WHEN abs(price_move_pct) < 0.3 * avg_move_pct AND vol_zscore > 1.5 THEN 'high_vol_low_move'
            WHEN abs(price_move_pct) > 2 * avg_move_pct AND vol_zscore < -0.5 THEN 'high_move_low_vol' END
           AS divergence_type
FROM hours
WINDOW market AS (PARTITION BY exchange, symbol)
QUALIFY divergence_type IS NOT NULL
