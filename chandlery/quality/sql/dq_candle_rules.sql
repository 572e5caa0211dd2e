-- uses: newest_candles
SELECT exchange, symbol, timeframe, open_time, rule_name, open_price, high_price, low_price, close_price, volume
FROM (
    SELECT *, unnest([
        CASE WHEN high_price < open_price OR high_price < close_price OR high_price < low_price THEN 'high_too_low' END,
        CASE WHEN low_price > open_price OR low_price > close_price OR low_price > high_price THEN 'low_too_high' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
             THEN 'price_not_positive' END,
        CASE WHEN open_time <> date_trunc('minute', open_time) THEN 'off_minute' END,
        CASE WHEN close_time <= open_time THEN 'close_not_after_open' END
    ]) AS rule_name
    FROM newest_candles
)
WHERE rule_name IS NOT NULL
