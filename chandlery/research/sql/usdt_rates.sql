-- uses: minute_candles
WITH RECURSIVE priced AS (
    SELECT base_asset, quote_asset, arg_max(close_price, open_time) AS price
    FROM minute_candles JOIN markets USING (exchange, symbol)
    WHERE age_days <= 1 AND close_price > 0 GROUP BY exchange, symbol, base_asset, quote_asset
),
links(asset, via, factor) AS (
    SELECT base_asset, quote_asset, price FROM priced UNION ALL SELECT quote_asset, base_asset, 1 / price FROM priced
),
rates(asset, hops, usdt_rate, market_count) USING KEY (asset) AS (
    SELECT 'USDT', 0, 1::DOUBLE, 0::BIGINT
    UNION ALL
    SELECT links.asset, min(hops) + 1, avg(factor * usdt_rate), count(*)
    FROM links JOIN rates ON rates.asset = via
    WHERE links.asset NOT IN (SELECT asset FROM recurring.rates)
    GROUP BY links.asset
)
SELECT asset, hops, usdt_rate, coalesce(market_count, 0) AS market_count
FROM (SELECT DISTINCT asset FROM links) LEFT JOIN rates USING (asset)
