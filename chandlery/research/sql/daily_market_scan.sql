-- uses: top_movers, unusual_volume, realized_volatility_scan, regime_summary, breakout_candidates, data_health
SELECT exchange, symbol, pct_change_24h, quote_volume_24h, volume_zscore, vol_7d_pct, scan.vol_30d_pct, vol_ratio,
       atr_14d, trend_30d_pct, regime, setup, freshness_status
FROM data_health
JOIN realized_volatility_scan AS scan USING (exchange, symbol)
LEFT JOIN top_movers USING (exchange, symbol)
LEFT JOIN unusual_volume USING (exchange, symbol)
LEFT JOIN regime_summary USING (exchange, symbol)
LEFT JOIN breakout_candidates USING (exchange, symbol)
WHERE timeframe = '1m'
