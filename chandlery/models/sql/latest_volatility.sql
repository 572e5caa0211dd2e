-- Each market's latest row of the volatility mart.
-- uses: mart_volatility
SELECT * FROM mart_volatility QUALIFY window_start = max(window_start) OVER (PARTITION BY exchange, symbol)
