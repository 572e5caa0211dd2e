-- uses: minute_candles
WITH ranges AS (
    SELECT exchange, symbol, arg_max(close_price, open_time) AS last_close, max(high_price) AS high_30d,
           min(low_price) AS low_30d, sum(volume) FILTER (open_time::DATE = last_date) AS last_volume,
           sum(volume) / count(DISTINCT open_time::DATE) AS mean_volume
    FROM (
        SELECT *, max(open_time::DATE) OVER (PARTITION BY exchange, symbol) AS last_date
        FROM minute_candles WHERE age_days <= 30
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (last_volume, mean_volume), (high_30d - last_close) / nullif(high_30d, 0) * 100 AS pct_from_high,
       (last_close - low_30d) / nullif(low_30d, 0) * 100 AS pct_from_low,
       last_volume / nullif(mean_volume, 0) AS vol_vs_avg,
       CASE WHEN pct_from_high < 0.5 AND last_volume > 1.2 * mean_volume THEN 'near_high_high_vol'
            WHEN pct_from_high < 0.5 THEN 'near_high' WHEN pct_from_low < 0.5 THEN 'near_low'
            ELSE 'mid_range' END AS setup
FROM ranges
