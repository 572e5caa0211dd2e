-- uses: monthly_trends, latest_volatility
SELECT exchange, symbol, 100 * realized_vol_30d AS vol_30d_pct, trend AS trend_30d_pct, avg_true_range AS atr,
       level || CASE WHEN trend > cut THEN '_uptrend' WHEN trend < -cut THEN '_downtrend' ELSE '_sideways' END AS regime
FROM (
    SELECT *, CASE WHEN realized_vol_30d > 0.6 THEN 'high_vol' WHEN realized_vol_30d < 0.2 THEN 'low_vol'
                   ELSE 'mid_vol' END AS level,
           CASE level WHEN 'low_vol' THEN 5 ELSE 10 END AS cut
    FROM monthly_trends JOIN latest_volatility USING (exchange, symbol)
)
