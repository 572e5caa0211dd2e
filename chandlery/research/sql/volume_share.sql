-- uses: minute_candles
SELECT *, total_vol_m / nullif(sum(total_vol_m) OVER (PARTITION BY exchange), 0) * 100 AS vol_share_pct
FROM (
    SELECT exchange, symbol, sum(quote_volume) / 1e6 AS total_vol_m
    FROM minute_candles WHERE age_days <= 30 GROUP BY ALL
)
