-- uses: historical_backfill as newest_candles, backfill_clock as clock, market_standing, mart_market_regime
SELECT exchange, symbol, candle_count, day_count, standing.realized_vol_30d, count(regime) AS regime_days,
       arg_max(regime, trade_date) AS regime, coin_count
FROM market_standing AS standing LEFT JOIN mart_market_regime USING (exchange, symbol)
GROUP BY ALL
