-- uses: newest_candles, coin_listings
WITH stored AS (SELECT exchange, symbol, count(*) AS candle_count FROM newest_candles GROUP BY ALL)
SELECT exchange, symbol, 'unknown_exchange' AS problem, candle_count
FROM stored WHERE exchange NOT IN (SELECT exchange_id FROM exchanges)
UNION ALL
SELECT exchange, symbol, 'unlisted_market', candle_count FROM stored ANTI JOIN markets USING (exchange, symbol)
UNION ALL
SELECT exchange, symbol, 'unknown_coin', candle_count
FROM stored JOIN markets USING (exchange, symbol) WHERE upper(base_asset) NOT IN (SELECT symbol FROM coin_listings)
