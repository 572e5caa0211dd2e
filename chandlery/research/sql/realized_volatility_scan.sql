-- uses: volatility_timeline
SELECT exchange, symbol, trade_date::TIMESTAMP AS as_of_date, vol_7d_pct, vol_30d_pct, vol_ratio, atr_14d
FROM volatility_timeline
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY exchange, symbol)
