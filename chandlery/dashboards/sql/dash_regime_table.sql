-- uses: mart_market_regime
SELECT exchange, symbol, trade_date, (row_number() OVER (ORDER BY trade_date DESC, symbol, exchange))::INTEGER AS place,
       regime, realized_vol_7d, atr_14
FROM mart_market_regime QUALIFY place <= 50
