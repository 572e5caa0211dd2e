WITH typed AS (SELECT exchange, raw_symbol, count(*) AS page_count FROM ohlcv_pages GROUP BY ALL),
quotes AS (
    SELECT unnest(tickers) AS quote, generate_subscripts(tickers, 1) AS priority
    FROM (SELECT ['USDT', 'BUSD', 'USDC', 'TUSD', 'BTC', 'ETH', 'BNB', 'USD'] AS tickers)
),
matches AS (
    SELECT typed.*, symbol, 'listed' AS matched_by, 0 AS priority
    FROM typed JOIN markets USING (exchange) WHERE symbol = raw_symbol
    UNION ALL
    SELECT typed.*, symbol, 'suffix', priority
    FROM typed JOIN quotes ON ends_with(raw_symbol, quote) JOIN markets USING (exchange)
    WHERE symbol = left(raw_symbol, length(raw_symbol) - length(quote)) || '/' || quote
    UNION ALL
    SELECT typed.*, symbol, 'native_id', 98 FROM typed JOIN markets USING (exchange)
    WHERE upper(native_id) = upper(raw_symbol)
    UNION ALL
    SELECT *, raw_symbol, 'unresolved', 99 FROM typed
)
SELECT exchange, raw_symbol, symbol, matched_by, page_count
FROM matches
QUALIFY row_number() OVER (PARTITION BY exchange, raw_symbol ORDER BY priority, symbol) = 1
