-- uses: candle_statistics
SELECT exchange, symbol, total_candles, pct_bullish AS pct_bull, 100 - pct_bullish AS pct_bear FROM candle_statistics
