-- uses: newest_candles, fact_candles, mart_volatility
WITH outcomes(model, column_name, test_name, has_failed) AS (
    SELECT 'stg_klines',
           unnest(['open_time', 'exchange', 'symbol', 'timeframe', 'high_price', 'low_price', 'close_price', 'volume']),
           'not_null',
           unnest([open_time IS NULL, exchange IS NULL, symbol IS NULL, timeframe IS NULL, high_price IS NULL,
                   low_price IS NULL, close_price IS NULL, volume IS NULL])
    FROM newest_candles
    UNION ALL
    SELECT 'stg_klines', 'timeframe', 'accepted_values',
           timeframe NOT IN ('1m', '3m', '5m', '15m', '30m', '1h', '2h', '4h', '6h', '12h', '1d')
    FROM newest_candles
    UNION ALL
    SELECT 'fact_candles', unnest(['open_time', 'exchange', 'symbol', 'price_change_pct']), 'not_null',
           unnest([open_time IS NULL, exchange IS NULL, symbol IS NULL, price_change_pct IS NULL])
    FROM fact_candles
    UNION ALL
    SELECT 'fact_candles', 'is_bullish', 'accepted_values', is_bullish NOT IN (0, 1) FROM fact_candles
    UNION ALL
    SELECT 'mart_volatility', unnest(['window_start', 'exchange', 'symbol']), 'not_null',
           unnest([window_start IS NULL, exchange IS NULL, symbol IS NULL])
    FROM mart_volatility
)
SELECT model, column_name, test_name, count(*) AS checked_rows, count(*) FILTER (has_failed) AS failed_rows,
       failed_rows = 0 AS passed
FROM outcomes GROUP BY model, column_name, test_name
