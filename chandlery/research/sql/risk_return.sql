-- uses: monthly_trends, latest_volatility
SELECT exchange, symbol, 100 * realized_vol_30d AS vol_30d_pct, trend AS return_30d
FROM monthly_trends JOIN latest_volatility USING (exchange, symbol)
