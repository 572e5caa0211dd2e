-- uses: minute_candles
WITH shared AS (
    SELECT exchange, symbol, volume, avg(close_price) OVER moment AS mean_close,
           (close_price - mean_close) / mean_close * 100 AS premium, sum(volume) OVER moment AS all_volume
    FROM minute_candles WHERE age_days <= 30 AND close_price > 0
    WINDOW moment AS (PARTITION BY symbol, open_time)
    QUALIFY count(*) OVER moment >= 2
)
SELECT exchange, symbol, count(*) AS shared_minutes, avg(premium) AS avg_premium_pct,
       max(abs(premium)) AS max_abs_premium_pct, sum(volume) / nullif(sum(all_volume), 0) * 100 AS volume_share_pct
FROM shared GROUP BY ALL
