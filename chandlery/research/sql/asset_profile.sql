-- uses: minute_candles, ticker_coins
SELECT traded.*, base_asset, coin_id, coin_name, market_cap_rank
FROM (
    SELECT exchange, symbol, arg_max(close_price, open_time) AS last_close, max(high_price) AS high_30d,
           min(low_price) AS low_30d, sum(quote_volume) AS quote_volume_30d
    FROM minute_candles WHERE age_days <= 30 GROUP BY ALL
) AS traded
LEFT JOIN markets USING (exchange, symbol)
LEFT JOIN ticker_coins ON ticker = upper(base_asset)
