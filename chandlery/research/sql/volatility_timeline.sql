-- uses: mart_volatility
SELECT exchange, symbol, window_start::DATE AS trade_date, 100 * realized_vol_7d AS vol_7d_pct,
       100 * realized_vol_30d AS vol_30d_pct, realized_vol_7d / nullif(realized_vol_30d, 0) AS vol_ratio,
       avg_true_range AS atr_14d
FROM mart_volatility
